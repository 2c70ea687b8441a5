"""Land the filings event topic in the raw table with Structured Streaming.

Each micro-batch is decoded, joined to the fetched documents and written to its own folder
``query=<id>/batch=<n>`` with overwrite, so a batch replayed after a failure replaces its own output instead of
adding a copy. Each batch notes the ranges of offsets it landed, and later batches leave those out. A batch reads neither
the raw table nor documents of other addresses' shelves. The checkpoint makes a restart resume after the last committed batch.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from riskloom.operators.events import decoded_events, raw_filings, with_payloads
from riskloom.sinks.documents import DOCUMENT_SCHEMA, DocumentStore
from riskloom.sinks.lake import Lake

log = logging.getLogger(__name__)

TOPIC_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])
RAW_TABLE = "raw/filings"
AUDIT_TABLE = "raw/filings_batch_outcome"
RANGES_TABLE = "raw/filings_landed_ranges"


def topic_stream(spark: SparkSession, path: str, files_per_batch: int = 200) -> DataFrame:
    """The topic as a stream of landed Parquet message files (a Kafka source has the same columns).

    ``path`` is one file or a folder of part files.
    """
    # As a pattern, the path may name a file; a plain stream path must be a folder.
    return spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")


def read_raw(lake: Lake) -> DataFrame:
    """The raw table over all batch folders, one row per (partition, offset); empty before the first message."""
    if not lake.exists(RAW_TABLE):
        nothing = lake.spark.createDataFrame([], TOPIC_SCHEMA)
        documents = lake.spark.createDataFrame([], DOCUMENT_SCHEMA)
        return raw_filings(nothing, documents, F.lit(""), F.lit(None))
    rows, position = lake.read(RAW_TABLE).drop("query", "batch"), ["kafka_partition", "kafka_offset"]
    # Payloads are large, and seldom has a position landed twice: whole rows are compared only if one has.
    landed_twice = rows.groupBy(*position).count().where("count > 1")
    return rows if landed_twice.isEmpty() else rows.dropDuplicates(position)


def offset_ranges(rows: DataFrame) -> DataFrame:
    """The positions of ``rows`` as stretches of neighbouring offsets: ``kafka_partition``, ``first`` and ``last``."""
    order = Window.partitionBy("kafka_partition").orderBy("kafka_offset")
    stretch = F.col("kafka_offset") - F.row_number().over(order)
    return rows.select("kafka_partition", "kafka_offset", stretch.alias("stretch")).groupBy("kafka_partition", "stretch").agg(
        F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last")).drop("stretch")


def not_landed(rows: DataFrame, lake: Lake, query: str, batch_id: int) -> DataFrame:
    """``rows`` without the positions that another batch has landed, going by the noted ranges and not by the raw table."""
    if not lake.exists(RANGES_TABLE):
        return rows
    span = rows.agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high")).first()
    landed = lake.read(RANGES_TABLE).where(
        ((F.col("query") != query) | (F.col("batch") != batch_id)) & (F.col("first") <= span["high"]) & (F.col("last") >= span["low"])
    ).select(F.col("kafka_partition").alias("landed_partition"), "first", "last")
    if landed.isEmpty():
        return rows
    same = (F.col("kafka_partition") == F.col("landed_partition")) & F.col("kafka_offset").between(F.col("first"), F.col("last"))
    return rows.join(landed, same, "left_anti")


def batch_writer(lake: Lake, checkpoint: str):
    """foreachBatch function: decode, drop already landed positions, attach documents, write the batch folder."""
    store = DocumentStore(lake)

    def write(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        spark = batch_df.sparkSession
        # Batch numbers start anew with each checkpoint; the id that Spark keeps there tells them apart.
        query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        decoded = decoded_events(batch_df).persist()
        new = not_landed(decoded, lake, query, batch_id)
        rows = with_payloads(new, store.lookup(new.select("filing_url")), F.lit(str(batch_id)), F.lit(now))
        outcome = Observation(f"fetch_{batch_id}")
        observed = rows.observe(
            outcome,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("fetch_success")).alias("fetched"),
            F.count_if(~F.col("fetch_success")).alias("not_fetched"),
        )
        folder = f"query={query}/batch={batch_id}"
        observed.write.mode("overwrite").parquet(lake.path(f"{RAW_TABLE}/{folder}"))
        offset_ranges(new).coalesce(1).write.mode("overwrite").parquet(lake.path(f"{RANGES_TABLE}/{folder}"))
        decoded.unpersist()
        counts = outcome.get
        audit = spark.createDataFrame(
            [(batch_id, counts["rows"], counts["fetched"], counts["not_fetched"], now)],
            "batch_id long, rows long, fetched long, not_fetched long, written_at timestamp",
        )
        audit.write.mode("overwrite").parquet(lake.path(f"{AUDIT_TABLE}/{folder}"))
        log.info("raw filings batch %s: %s rows, %s fetched, %s not fetched",
                 batch_id, counts["rows"], counts["fetched"], counts["not_fetched"])

    return write


def land_topic(
    spark: SparkSession,
    topic: DataFrame,
    documents: DataFrame,
    lake: Lake,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> DataFrame:
    """Run the landing stream (to completion when ``available_now``) and return the raw table.

    ``documents`` are filed first. Those fetched later can be added to the lake's ``DocumentStore`` while the stream runs.
    """
    DocumentStore(lake).add(documents)
    writer = topic.writeStream.foreachBatch(batch_writer(lake, checkpoint)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if not available_now:
        return query
    query.awaitTermination()
    return read_raw(lake)
