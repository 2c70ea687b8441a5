"""Companies that file several reports within a short time, watched live on the filings topic."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.events import decode_value
from riskloom.sinks.lake import Lake

DAY_SECONDS = 86_400
ADDRESS = "/Archives/data/([^/]+)/([^/]+)/"


def filings_of(messages: DataFrame) -> DataFrame:
    """``cik``, ``accession`` and earliest message ``time`` of every filing that messages give an address of."""
    _, event = decode_value(F.col("value"))
    named = messages.select("timestamp", event["filing_url"].alias("url")).select(
        "timestamp", F.regexp_extract("url", ADDRESS, 1).alias("cik"), F.regexp_extract("url", ADDRESS, 2).alias("accession"))
    return named.where("accession <> ''").groupBy("cik", "accession").agg(F.min("timestamp").alias("time"))


def joined_stretches(rows: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """``first``, ``last`` and ``filings`` of the stretches of each key that lie at most the gap apart, as fewer, longer ones."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.unix_micros("first") - F.unix_micros(reached) > gap_seconds * 1_000_000).cast("int"), F.lit(1))
    numbered = rows.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("filings").alias("filings")).drop("stretch")


def bursts(filings: DataFrame, gap_seconds: int = DAY_SECONDS, min_filings: int = 3) -> DataFrame:
    """One row per run of filings of a company in which each comes at most the gap after the one before.

    Filings are joined within each day first, so a company with very many of them is spread over tasks.
    """
    single = filings.select("cik", F.col("time").cast("date").alias("day"), F.col("time").alias("first"), F.col("time").alias("last"), F.lit(1).alias("filings"))
    days = joined_stretches(single, ["cik", "day"], gap_seconds).drop("day")
    return joined_stretches(days, ["cik"], gap_seconds).where(F.col("filings") >= min_filings).select(
        "cik", F.col("first").alias("burst_start"), F.col("last").alias("burst_end"), F.col("filings").cast("long").alias("filings"))


FILINGS = "bursts/filings"
REPORTS = "bursts/reports"


def watch_bursts(topic: DataFrame, lake: Lake, gap_seconds: int = DAY_SECONDS, min_filings: int = 3) -> DataFrame:
    """Follow the topic and return all bursts so far.

    Each micro-batch adds its filings to the lake and reports the bursts of their companies as they stand, so a burst is
    reported once it has enough filings. A repeated batch replaces its own rows; the checkpoint lies in the lake.
    """
    checkpoint = lake.path("_checkpoints/bursts")

    def write(batch: DataFrame, number: int) -> None:
        if batch.isEmpty():
            return
        query = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        folder = f"query={query}/batch={number}"
        filings_of(batch).write.mode("overwrite").parquet(lake.path(f"{FILINGS}/{folder}"))
        companies = batch.sparkSession.read.parquet(lake.path(f"{FILINGS}/{folder}")).select("cik").distinct()
        known = known_filings(lake).join(companies, "cik", "left_semi")
        bursts(known, gap_seconds, min_filings).write.mode("overwrite").parquet(lake.path(f"{REPORTS}/{folder}"))

    topic.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return bursts(known_filings(lake), gap_seconds, min_filings)


def known_filings(lake: Lake) -> DataFrame:
    """Every filing seen so far with the time of its earliest message."""
    if not lake.exists(FILINGS):
        return lake.spark.createDataFrame([], "cik string, accession string, time timestamp")
    return lake.read(FILINGS).groupBy("cik", "accession").agg(F.min("time").alias("time"))
