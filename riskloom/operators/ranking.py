"""Global ranking without funnelling every row, or every tied row, through one task.

A bare ``row_number().over(orderBy(...))`` moves the whole table into one partition. Instead the rows are
range-partitioned and sorted on the full order (score, then the tie column), so a score shared by a large
share of rows is still cut across many partitions by its tie values. Each row records its partition and
its position inside it; that placed copy is materialised once, so the numbering comes from one fixed
layout even if tasks are retried. The per-partition row counts form a table with one row per sort
partition (bounded by the shuffle partition count, not by the data); their running totals are each
partition's first rank, and that small table is broadcast back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def dense_priority_rank(
    df: DataFrame,
    score_col: str,
    tie_col: str,
    out: str = "priority_rank",
    materialize: Callable[[DataFrame], DataFrame] = _checkpoint,
) -> DataFrame:
    """Ranks 1..n by ``score_col`` descending, ties by ``tie_col`` ascending, with no gaps.

    ``materialize`` writes the placed rows to shared storage and returns the written copy (by default a
    reliable ``checkpoint`` into the session's checkpoint folder).
    """
    order = [F.col(score_col).desc_nulls_last(), F.col(tie_col).asc_nulls_last()]
    placed = materialize(
        df.orderBy(*order).select(
            "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")
        )
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    numbered = placed.join(F.broadcast(offsets), on="_part", how="inner")
    rank = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(out, rank.cast("int")).drop("_part", "_pos", "_first", "_offset")
