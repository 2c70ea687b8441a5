"""Intermediate tables of one run, on the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from riskloom.sinks.lake import shared_root


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a fresh shared folder, read back.

    The copy cuts the lineage, lets several later steps read one result, and outlives any executor.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/riskloom-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
