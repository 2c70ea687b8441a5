"""Intake of claims deliveries: what a delivery holds, column by column, before anything is cleaned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.claims import ClaimsJob
from riskloom.sources.tables import CLAIMS_SOURCES, read_csv_table


def column_profile(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """One row per column: all rows, those with a value (neither null nor empty), and the first and last value.

    Values are compared as text, code point by code point. One pass over the table serves all columns.
    """
    filled = lambda c: F.when(F.col(c) != "", F.col(c))
    figures = table.agg(F.count("*").alias("rows"), *[
        F.struct(F.count(filled(c)), F.min(filled(c)), F.max(filled(c))).alias(f"p{i}") for i, c in enumerate(columns)])
    each = F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"p{i}.col1").alias("filled_count"),
        F.col(f"p{i}.col2").alias("lowest_value"), F.col(f"p{i}.col3").alias("highest_value")) for i, c in enumerate(columns)])).alias("c")
    return figures.select("rows", each).select(
        F.lit(name).alias("table_name"), "c.column_name", F.col("rows").alias("row_count"), "c.filled_count", "c.lowest_value", "c.highest_value")


def csv_intake_profile(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Land the four claims sources delivered as CSV and profile their expected columns.

    The headers of all four are checked before any is landed; further columns are landed too.
    """
    job = ClaimsJob(spark, delivery_dir, reader=read_csv_table)
    names = [r.table_name for r in job.landing.collect()]
    return reduce(DataFrame.unionByName, [column_profile(job.lake.read(f"raw/{n}"), n, CLAIMS_SOURCES[n]) for n in names])
