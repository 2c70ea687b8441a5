"""Replay of the filings topic from a point in time, for backfill.

A replay begins, in each partition, at the first offset that was written at the chosen time or later, and takes
everything from there on. Its messages are kept as they came, and the raw filings table gets those positions that it
lacks. A replay that stops is resumed by running it again: its checkpoint lies in the lake and carries its start time.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sinks.documents import DocumentStore
from riskloom.sinks.lake import Lake
from riskloom.streaming.raw_filings import TOPIC_SCHEMA, batch_writer, topic_stream

REPLAY_COLUMNS = {"kafka_partition": "partition", "kafka_offset": "offset", "message_time": "timestamp", "message_key": "key", "value": "value"}


def as_utc(time: dt.datetime) -> dt.datetime:
    """``time`` with its zone; a time without one is UTC."""
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def start_offsets(messages: DataFrame, start_time: dt.datetime) -> DataFrame:
    """``partition`` and ``first``, its lowest offset written at ``start_time`` or later; partitions without one are left out."""
    late = messages.where(F.col("timestamp") >= F.lit(as_utc(start_time)))
    return late.groupBy("partition").agg(F.min("offset").alias("first"))


def landed_messages_from(spark: SparkSession, path: str, start_time: dt.datetime, files_per_batch: int = 200) -> DataFrame:
    """The landed message files at ``path`` as a stream that begins at ``start_time``.

    The start offsets are one row for each partition of the topic.
    """
    first = start_offsets(spark.read.schema(TOPIC_SCHEMA).parquet(path), start_time)
    return topic_stream(spark, path, files_per_batch).join(F.broadcast(first), "partition").where(F.col("offset") >= F.col("first")).select(
        TOPIC_SCHEMA.fieldNames())


def broker_options(servers: str, topic: str, start_time: dt.datetime | None = None, per_batch: int = 1_000_000) -> dict[str, str]:
    """Options of Spark's Kafka source for a topic from ``start_time`` on, or from its earliest message.

    The broker looks up the first offset of each partition that was written then or later. A partition without one begins
    with what arrives from now on. A resumed stream goes by its checkpoint.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "maxOffsetsPerTrigger": str(per_batch), "failOnDataLoss": "true"}
    if start_time is None:
        return options | {"startingOffsets": "earliest"}
    return options | {"startingTimestamp": str(int(as_utc(start_time).timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}


def broker_stream(spark: SparkSession, servers: str, topic: str, start_time: dt.datetime | None = None) -> DataFrame:
    """A live topic with the columns of the landed message files. Needs Spark's Kafka connector on the class path."""
    return spark.readStream.format("kafka").options(**broker_options(servers, topic, start_time)).load().select(TOPIC_SCHEMA.fieldNames())


def replay_table(start_time: dt.datetime, source: str) -> str:
    """Name of the table and checkpoint of the replay of ``source`` from ``start_time``."""
    return f"replay/{source}-{as_utc(start_time).astimezone(dt.timezone.utc):%Y%m%dT%H%M%S%f}"


def replay(topic: DataFrame, documents: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Run the replay ``name`` over the messages of the stream ``topic`` and return them, one row per position.

    A batch repeated after a failure replaces its own messages. Redelivered copies count once.
    """
    checkpoint = lake.path(f"_checkpoints/{name}")
    DocumentStore(lake).add(documents)
    land = batch_writer(lake, checkpoint)

    def write(batch: DataFrame, number: int) -> None:
        if not batch.isEmpty():
            query = json.loads(batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0])["id"]
            batch.write.mode("overwrite").parquet(lake.path(f"{name}/query={query}/batch={number}"))
            land(batch, number)

    topic.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    rows = lake.read(name) if lake.exists(name) else lake.spark.createDataFrame([], TOPIC_SCHEMA)
    return rows.dropDuplicates(["partition", "offset"]).select(*[
        (F.col(c).cast("string") if c == "key" else F.col(c)).alias(n) for n, c in REPLAY_COLUMNS.items()])
