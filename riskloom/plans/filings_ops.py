"""Operational filings jobs: audits, retention, layout, schema growth, lineage, retries, incremental runs."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField

from riskloom.functions.columns import iso_date
from riskloom.operators import events as E, quality as Q
from riskloom.operators.text import published_text
from riskloom.plans.filings import PARSED_COLUMNS, POSITION, FilingsJob, parse_valid
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming.bursts import watch_bursts
from riskloom.streaming.raw_filings import RAW_TABLE, topic_stream

log = logging.getLogger(__name__)


def _layer_rows(rows: list[tuple]) -> DataFrame:
    """Stack one-row aggregates (name, count Column source) into a small table without a driver round trip."""
    frames = [df.select(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("row_count")) for name, df in rows]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def filings_layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per filings layer and rows lost between layers."""
    job = FilingsJob(spark, source_dir)
    counts = _layer_rows([("raw", job.raw), ("parsed", job.parsed), ("quarantine", job.quarantine), ("enriched", job.enriched)])
    wide = counts.groupBy().pivot("layer", ["raw", "parsed", "quarantine", "enriched"]).agg(F.first("row_count"))
    lost = F.explode(F.array(
        F.struct(F.lit("raw").alias("layer"), F.col("raw").alias("row_count"), F.lit(0).cast("bigint").alias("rows_lost")),
        F.struct(F.lit("parsed").alias("layer"), F.col("parsed").alias("row_count"),
                 (F.col("raw") - F.col("parsed") - F.col("quarantine")).alias("rows_lost")),
        F.struct(F.lit("quarantine").alias("layer"), F.col("quarantine").alias("row_count"), F.lit(0).cast("bigint").alias("rows_lost")),
        F.struct(F.lit("enriched").alias("layer"), F.col("enriched").alias("row_count"),
                 (F.col("parsed") - F.col("enriched")).alias("rows_lost")),
    ))
    out = wide.select(lost.alias("l")).select("l.*").withColumn("ok", F.col("rows_lost") == 0)
    for r in out.where(~F.col("ok")).collect():
        log.warning("filings layer %s lost %s rows", r["layer"], r["rows_lost"])
    return out


def filing_retention_cut(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Cut rows older than their layer's retention; one row per layer with the counts.

    Only runs that hold expired rows are rewritten. The rows of a run are of one age, so most runs stay or go as a whole.
    """
    job = FilingsJob(spark, source_dir)
    now = F.lit(as_of or job.ctx.run_ts).cast("timestamp")
    raw_rows = job.raw.count()
    job.enriched
    rows = [("raw", raw_rows, raw_rows, 0)]
    for layer, table, time, days in [
        ("parsed", job.PARSED, "processed_timestamp", 730), ("enriched", job.ENRICHED, "enrichment_timestamp", 730),
        ("quarantine", job.QUARANTINE, "error_timestamp", 90),
    ]:
        stored = job.lake.read(table)
        before = stored.count()
        keep = F.coalesce(F.col(time) >= now - F.make_dt_interval(F.lit(days)), F.lit(False))
        job.lake.revise(stored.where(keep), table, stored.where(~keep))
        after = job.lake.read(table).count()
        rows.append((layer, before, after, before - after))
    return spark.createDataFrame(rows, "layer string, rows_before bigint, rows_after bigint, rows_removed bigint")


def partitioned_filing_layout(spark: SparkSession, source_dir: str, table_name: str | None = None) -> DataFrame:
    """Parsed filings written in folders by form type and filed day, registered as a table; rows per folder.

    Without a ``table_name`` each run registers a table of its own, ``parsed_filings_by_day_<id>``.
    """
    table_name = table_name or f"parsed_filings_by_day_{uuid.uuid4().hex}"
    job = FilingsJob(spark, source_dir)
    parsed = job.parsed.select(*PARSED_COLUMNS).withColumn("filed_day", iso_date("filed_date"))
    path = job.lake.path("silver/parsed_filings_by_day")
    # Each folder is filled by one task, or by several where it is large, so there are few small files.
    parsed.hint("rebalance", "filing_type", "filed_day").write.mode("overwrite").partitionBy("filing_type", "filed_day").parquet(path)
    schema = parsed.schema
    fields = [f for f in schema.fields if f.name not in ("filing_type", "filed_day")]
    read_schema = schema.__class__(fields + [StructField("filing_type", StringType()), StructField("filed_day", DateType())])
    spark.sql(f"CREATE TABLE {table_name} USING parquet LOCATION '{path}'")
    spark.catalog.recoverPartitions(table_name)
    layout = spark.read.schema(read_schema).parquet(path)
    return layout.groupBy("filing_type", "filed_day").agg(F.count(F.lit(1)).alias("row_count"))


def raw_schema_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append later events carrying two more fields onto the raw table; earlier rows read them as null.

    Messages up to the midpoint of the topic's time span are written first with the original columns;
    the rest are appended with ``message_key`` and ``message_time`` added. Reading back merges schemas.
    """
    job = FilingsJob(spark, source_dir)
    topic = read_table(spark, source_dir, "filing_events")
    mid = topic.select(
        F.timestamp_seconds((F.unix_seconds(F.min("timestamp")) + F.unix_seconds(F.max("timestamp"))) / 2)
    ).scalar()
    early = topic.where(F.col("timestamp") <= mid)
    late = topic.where(F.col("timestamp") > mid)
    docs = read_table(spark, source_dir, "filing_documents")
    table = "raw/filings_evolving"
    job.lake.overwrite(E.raw_filings(early, docs, F.lit("0"), job.run_ts), table)
    keyed = late.select("*", F.col("key").cast("string").alias("_k"), F.col("timestamp").alias("_t"))
    grown = E.raw_filings(keyed, docs, F.lit("1"), job.run_ts)
    extra = keyed.dropDuplicates(["partition", "offset"]).select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("_k").alias("message_key"), F.col("_t").alias("message_time"),
    )
    return job.lake.append(grown.join(extra, ["kafka_partition", "kafka_offset"], "left"), table)


def filings_per_accession(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits, distinct files, polls and poll times per filing accession."""
    hits = read_table(spark, source_dir, "search_hits").where(F.instr("_id", ":") > 0)
    split = hits.select(
        F.substring_index("_id", ":", 1).alias("accession"),
        F.expr("substr(_id, instr(_id, ':') + 1)").alias("file_name"),
        "poll_timestamp",
        iso_date(F.col("_source.file_date")).alias("filed"),
    )
    agg = split.groupBy("accession").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("file_name").alias("distinct_files"),
        F.min("poll_timestamp").alias("first_poll"),
        F.max("poll_timestamp").alias("last_poll"),
        F.min("filed").alias("filed"),
    )
    late = F.col("first_poll") > F.col("filed").cast("timestamp") + F.expr("INTERVAL 2 DAYS")
    return agg.select("accession", "hits", "distinct_files", "first_poll", "last_poll",
                      F.coalesce(late, F.lit(False)).alias("late"))


def filing_duplicate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filings that several events report, by the accession in the document address."""
    messages = E.parse_messages(read_table(spark, source_dir, "filing_events").dropDuplicates(["partition", "offset"]))
    folder = F.regexp_extract("filing_url", "/Archives/data/[^/]*/([^/]+)/", 1)
    return (
        messages.withColumn("accession", F.replace(folder, F.lit("-"), F.lit(""))).where("accession <> ''")
        .groupBy("accession").agg(
            F.count_distinct("ingestion_id").alias("ingestion_ids"), F.count("*").alias("events"),
            F.min("message_time").alias("first_event"), F.max("message_time").alias("last_event"))
        .where("ingestion_ids > 1")
    )


def filing_bursts(spark: SparkSession, source_dir: str, gap: dt.timedelta = dt.timedelta(hours=24), min_filings: int = 3) -> DataFrame:
    """Companies that file several reports within a short time, found by watching the topic."""
    topic = topic_stream(spark, table_path(source_dir, "filing_events"))
    return watch_bursts(topic, FilingsJob(spark, source_dir).lake, int(gap.total_seconds()), min_filings)


def filing_accountability(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far every filing came that search found or the topic reported, and where it was lost.

    Filings are matched by accession without dashes. Page addresses name no filing.
    """
    named = F.replace(F.substring_index("_id", ":", 1), F.lit("-"), F.lit(""))
    hits = read_table(spark, source_dir, "search_hits").groupBy(named.alias("accession")).agg(F.count("*").alias("hits"))
    events = FilingsJob(spark, source_dir).raw.groupBy(E.accession_of(F.col("filing_url")).alias("accession")).agg(
        F.count("*").alias("events"), F.count_if(Q.is_valid()).alias("valid_events"), F.count_if("fetch_success").alias("fetched_events"))
    known = hits.join(events, "accession", "full").where("accession <> ''").na.fill(0)
    outcome = (
        F.when(F.col("events") == 0, "unlinked").when(F.col("valid_events") == 0, "quarantined")
        .when(F.col("fetched_events") == 0, "no_document").otherwise("complete")
    )
    return known.select("accession", "hits", "events", "valid_events", "fetched_events", outcome.alias("outcome"))


def ticker_event_order(spark: SparkSession, source_dir: str, block: int = 65536) -> DataFrame:
    """Position of each distinct message within its key, in topic order, and its delay after ingestion.

    A key holding a large share of messages is numbered in blocks: per (key, partition, offset block)
    counts give each block its starting position, then rows are numbered inside their block only.
    """
    topic = read_table(spark, source_dir, "filing_events").dropDuplicates(["partition", "offset"])
    ok, event = E.decode_value(F.col("value"))
    rows = topic.select(
        F.col("key").cast("string").alias("message_key"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        (F.col("offset") / block).cast("bigint").alias("_block"),
        "timestamp",
        F.try_to_timestamp(event["ingestion_timestamp"]).alias("_ingested"),
    )
    keys = ["message_key", "kafka_partition", "_block"]
    blocks = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("message_key").orderBy("kafka_partition", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy("kafka_offset")
    numbered = rows.join(starts, keys, "left").withColumn("key_sequence", F.col("_start") + F.row_number().over(inside))
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros("_ingested")) / F.lit(1_000_000))
    return numbered.select("message_key", "kafka_partition", "kafka_offset", F.col("key_sequence").cast("bigint"),
                           delay.cast("bigint").alias("delay_seconds"))


def document_fetch_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages landed, documents found and missing per topic partition."""
    raw = FilingsJob(spark, source_dir).raw
    return raw.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("fetch_success")).alias("fetched"),
        F.count_if(~F.col("fetch_success")).alias("not_fetched"),
        F.count_if(F.coalesce(F.col("filing_url").contains("/cgi-bin/"), F.lit(False))).alias("page_addresses"),
    )


def document_fetch_retry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw filings that landed without their document, and whether a later fetch completed them.

    Messages land in the month they were written, with what had been fetched by then; the retry sees all fetches.
    """
    job = FilingsJob(spark, source_dir)
    month = F.date_format("timestamp", "yyyyMM")
    landed = E.raw_filings_as_landed(job.source("filing_events"), job.source("filing_documents"), month)
    landed = landed.withColumn("query", F.lit("by_month")).withColumn("batch", F.col("batch_id").cast("int"))
    job.lake.overwrite(landed, RAW_TABLE, partition_by=["query", "batch"])
    return job.retry_fetches()


def filing_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each enriched filing traced to its parsed row, topic position and document address."""
    job = FilingsJob(spark, source_dir)
    parsed = job.parsed.select("filing_id", "kafka_partition", "kafka_offset")
    raw = job.raw.select("kafka_partition", "kafka_offset", "ingestion_id", "filing_url", "fetch_success", "batch_id")
    return (
        job.enriched.select("filing_id")
        .join(parsed, "filing_id")
        .join(raw, ["kafka_partition", "kafka_offset"])
        .select("filing_id", "ingestion_id", "kafka_partition", "kafka_offset", "filing_url", "fetch_success", "batch_id")
    )


def quarantine_retry_list(spark: SparkSession, source_dir: str, max_retries: int | None = None) -> DataFrame:
    """Re-validate quarantined filings: passing rows join the parsed table, the rest count one more retry."""
    job = FilingsJob(spark, source_dir)
    limit = job.rules.max_retries if max_retries is None else max_retries
    job.parsed
    held = job.lake.checkpoint(job.lake.read(job.QUARANTINE), "quarantine_before_retry")
    due = held.where(F.col("retry_count") < limit)
    found = due.select(*POSITION).join(job.raw, POSITION)
    passing = job.lake.checkpoint(found.where(Q.is_valid()), "quarantine_passing")
    if not passing.isEmpty():
        run = job.lake.next_run(job.HANDLED)
        job.lake.put(parse_valid(passing, job.profiles_of(passing), job.run_ts), job.PARSED, run)
        job.lake.put(passing.select(*POSITION), job.HANDLED, run)
    # The quarantine keeps rows that are still invalid (one more retry) and those out of retries; passing rows leave.
    retries = F.when(F.col("retry_count") < limit, F.col("retry_count") + 1).otherwise(F.col("retry_count")).cast("int")
    kept = held.join(passing.select(*POSITION), POSITION, "left_anti").withColumn("retry_count", retries)
    job.lake.revise(kept, job.QUARANTINE, due)
    still = due.join(passing.select(*POSITION), POSITION, "left_anti")
    return still.select("ingestion_id", "error_type", "error_message", "raw_payload", (F.col("retry_count") + 1).cast("int").alias("retry_count"))


def quarantine_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined filings that a later, valid event reported again; they leave the quarantine."""
    return FilingsJob(spark, source_dir).close_recovered()


def wide_required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw filings checked against the wider required-field rule, naming the missing fields."""
    raw = FilingsJob(spark, source_dir).raw
    missing = Q.missing_fields()
    return raw.select("kafka_partition", "kafka_offset", "ingestion_id", missing.alias("missing_fields")).withColumn(
        "is_valid", F.size("missing_fields") == 0
    )


def parsed_filings_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two arrivals of raw rows (before and after the midpoint of message time), each run processing only new rows."""
    job = FilingsJob(spark, source_dir)
    topic = read_table(spark, source_dir, "filing_events")
    docs = read_table(spark, source_dir, "filing_documents")
    mid = topic.select(
        F.timestamp_seconds((F.unix_seconds(F.min("timestamp")) + F.unix_seconds(F.max("timestamp"))) / 2)
    ).scalar()
    for arrived in (topic.where(F.col("timestamp") <= mid), topic):
        job.process(E.raw_filings(arrived, docs, F.lit("0"), job.run_ts))
    return job.lake.read(job.PARSED).withColumn("raw_text", published_text()).select(*PARSED_COLUMNS)

