"""Layered table storage (raw → clean → scored) on a shared file system.

Tables are Parquet folders under one root. The root lives inside the folder the cluster names in
``spark.checkpoint.dir`` (or the session's checkpoint directory), so every executor sees it and a lost
executor never takes a table with it. Writing a stage and reading it back also cuts the lineage of long
plans, which is how the jobs reuse a stage in several outputs without recomputing it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, read from the session."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        # A single-machine session has no shared storage to name; it gets its own folder once.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


class Lake:
    """A set of named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, name: str) -> Lake:
        """A lake of its own for one run, so that no run replaces files that an earlier result still reads.

        Jobs that carry on where the last run stopped are given a ``Lake`` at a lasting address instead.
        """
        return cls(spark, f"{shared_root(spark)}/riskloom/{name}-{uuid.uuid4().hex}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self.path(table) + "/_SUCCESS")) or (
            fs.exists(jpath) and len(fs.listStatus(jpath)) > 0
        )

    def read(self, table: str, merge_schema: bool = False) -> DataFrame:
        reader = self.spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        return reader.parquet(self.path(table))

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table with ``df`` and return the table read back (lineage cut)."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return self.read(table)

    def append(self, df: DataFrame, table: str) -> DataFrame:
        """Append ``df`` to a table (created if missing) and return the whole table."""
        df.write.mode("append").parquet(self.path(table))
        return self.read(table, merge_schema=True)

    def next_run(self, table: str) -> int:
        """Number of the first run that has no rows in ``table`` yet; ask the table that a run writes last."""
        last = self.read(table).agg(F.max("run")).first()[0] if self.exists(table) else None
        return 0 if last is None else last + 1

    def put(self, df: DataFrame, table: str, run: int, partition_by: list[str] | None = None) -> None:
        """Add what run number ``run`` found. A run repeated after a failure replaces its own rows."""
        df.write.mode("overwrite").partitionBy(*partition_by or []).parquet(f"{self.path(table)}/run={run}")

    def revise(self, df: DataFrame, table: str, changed: DataFrame, folders: tuple[str, ...] = ("run",)) -> None:
        """Replace the folders of ``table`` that ``changed`` rows lie in by their rows in ``df``; files of others stay.

        Both derive from the table and have its folder columns.
        """
        touched = changed.select(*folders).distinct().collect()
        if not touched:
            return
        wanted = F.broadcast(self.spark.createDataFrame(touched))  # one row for each folder
        new = self.checkpoint(df.join(wanted, list(folders), "left_semi"), f"revised/{table}")
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(self.path(table))
        for emptied in set(touched) - set(new.select(*folders).distinct().collect()):
            path = "/".join([table, *(f"{c}={emptied[c]}" for c in folders)])
            new.limit(0).drop(*folders).write.mode("overwrite").parquet(self.path(path))

    def cluster(self, df: DataFrame, table: str, key: str, files: int) -> DataFrame:
        """``df`` in up to ``files`` files cut by ranges of ``key``, so that a lookup of one key reads one file."""
        df.repartitionByRange(files, key).sortWithinPartitions(key).write.mode("overwrite").parquet(self.path(table))
        return self.read(table)

    def checkpoint(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise an intermediate result once and continue from the written copy."""
        return self.overwrite(df, f"_stage/{name}")
