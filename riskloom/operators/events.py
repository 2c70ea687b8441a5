"""Filing events: build them from polled search hits, encode them as topic messages, decode them back.

The search-hit → event step is a join of hits with the company directory flattened to one row per
(cik, accession); documents fetched from the filings site are a second table joined on address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The ten text fields of a filing event, in message order.
EVENT_FIELDS = [
    "ingestion_id", "ingestion_timestamp", "company_name", "ticker", "cik", "filing_type",
    "filed_date", "period_of_report", "filing_url", "source",
]
EVENT_SCHEMA = StructType([StructField(f, StringType(), True) for f in EVENT_FIELDS])

FILINGS_SITE = "https://filings.example.org"


def hit_form(source: Column) -> Column:
    """First root form when the list is non-empty, else the form type as given."""
    return F.coalesce(F.try_element_at(source["root_forms"], F.lit(1)), source["form_type"])


def directory_documents(directory: DataFrame) -> DataFrame:
    """One row per (cik, accession) listed by a company: the document at its first listing position."""
    recent = F.col("filings.recent")
    pos = directory.select(
        "cik",
        F.col("name").alias("company_name"),
        F.try_element_at(F.col("tickers"), F.lit(1)).alias("ticker"),
        F.posexplode(recent["accessionNumber"]).alias("pos", "accession_number"),
        recent["primaryDocument"].alias("_docs"),
    ).withColumn("primary_document", F.try_element_at(F.col("_docs"), F.col("pos") + 1))
    return pos.groupBy("cik", "accession_number").agg(
        F.first("company_name").alias("company_name"),
        F.first("ticker").alias("ticker"),
        F.min_by("primary_document", "pos").alias("primary_document"),
        F.min("pos").alias("first_position"),
        F.count(F.lit(1)).cast("int").alias("listed_count"),
    )


def hits_to_events(hits: DataFrame, directory: DataFrame, run_ts: Column) -> DataFrame:
    """One filing event per search hit (repeats kept), with the document address or a company page."""
    src = F.col("_source")
    has_colon = F.instr(F.col("_id"), ":") > 0
    accession = F.when(has_colon, F.substring_index(F.col("_id"), ":", 1))
    acc = F.replace(accession, F.lit("-"), F.lit(""))
    head = F.substring(acc, 1, 10)
    cik = F.when(has_colon, F.when(head.rlike(r"^[0-9]{10}$"), head.cast("decimal(10,0)").cast("string")).otherwise(F.lit("")))
    base = hits.select(
        F.col("_id"),
        F.monotonically_increasing_id().alias("_row"),
        has_colon.alias("_has_colon"),
        acc.alias("_acc"),
        cik.alias("cik"),
        hit_form(src).alias("filing_type"),
        src["file_date"].alias("filed_date"),
        src["period_of_report"].alias("period_of_report"),
    )
    companies = directory.select(
        "cik", F.col("name").alias("_name"), F.try_element_at(F.col("tickers"), F.lit(1)).alias("_ticker")
    )
    docs = (
        directory_documents(directory)
        .select("cik", F.replace(F.col("accession_number"), F.lit("-"), F.lit("")).alias("_acc"), "primary_document", "first_position")
        .groupBy("cik", "_acc")
        .agg(F.min_by("primary_document", "first_position").alias("_doc"))
    )
    joined = base.join(companies, "cik", "left").join(docs, ["cik", "_acc"], "left")
    doc = F.coalesce(F.col("_doc"), F.lit(""))
    page = F.concat(
        F.lit(f"{FILINGS_SITE}/cgi-bin/browse?action=getcompany&CIK="), F.col("cik"),
        F.lit("&type="), F.coalesce(F.col("filing_type"), F.lit("")), F.lit("&dateb=&owner=include&count=1"),
    )
    url = F.when(doc != "", F.concat(F.lit(f"{FILINGS_SITE}/Archives/data/"), F.col("cik"), F.lit("/"), F.col("_acc"), F.lit("/"), doc)).otherwise(page)
    return joined.select(
        F.sha2(F.concat_ws("\u001f", F.col("_id"), F.col("_row").cast("string"), run_ts.cast("string")), 256)
        .substr(1, 32).alias("ingestion_id"),
        F.date_format(run_ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("ingestion_timestamp"),
        F.when(F.col("_has_colon"), F.coalesce(F.col("_name"), F.lit(""))).otherwise(F.lit("")).alias("company_name"),
        F.when(F.col("_has_colon"), F.coalesce(F.col("_ticker"), F.lit(""))).otherwise(F.lit("")).alias("ticker"),
        F.when(F.col("_has_colon"), F.col("cik")).otherwise(F.lit("")).alias("cik"),
        "filing_type",
        "filed_date",
        "period_of_report",
        F.when(F.col("_has_colon"), url).otherwise(F.lit("")).alias("filing_url"),
        F.lit("search_api").alias("source"),
    )


def accession_of(url: Column) -> Column:
    """The accession without dashes that a document address names; empty for page addresses, which name none."""
    return F.replace(F.regexp_extract(url, "/Archives/data/[^/]*/([^/]+)/", 1), F.lit("-"), F.lit(""))


def message_key(ticker: Column) -> Column:
    return F.when(ticker.isNull() | (ticker == ""), F.lit("UNKNOWN")).otherwise(ticker)


def event_messages(events: DataFrame, partitions: int = 3) -> DataFrame:
    """Topic messages: key = ticker or UNKNOWN, value = the event as JSON, partition from the key alone."""
    key = message_key(F.col("ticker"))
    value = F.to_json(F.struct(*[F.col(f) for f in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return events.select(
        key.alias("message_key"),
        value.alias("value"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
    )


def decode_value(value: Column) -> tuple[Column, Column]:
    """(parse_ok, struct of the ten fields) from message bytes holding one UTF-8 JSON object."""
    text = value.cast("string")
    # As the only element of a list, an object with anything behind it is no longer valid.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    ok = F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))
    parsed = F.from_json(text, EVENT_SCHEMA, {"mode": "PERMISSIVE"})
    return ok, F.when(ok, parsed)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every message decoded into the ten event fields; broken messages give nulls and parse_ok false."""
    ok, event = decode_value(F.col("value"))
    return messages.select(
        F.col("key").cast("string").alias("message_key"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("message_time"),
        ok.alias("parse_ok"),
        *[event[f].alias(f) for f in EVENT_FIELDS],
    )


def latest_documents(documents: DataFrame) -> DataFrame:
    """One fetched document per address: the latest fetch wins."""
    return documents.groupBy("filing_url").agg(
        F.max_by(F.struct("raw_payload", "content_type"), "fetched_at").alias("d")
    ).select("filing_url", F.col("d.raw_payload").alias("raw_payload"))


def decoded_events(messages: DataFrame) -> DataFrame:
    """The event fields and topic position of each message; one row per distinct (partition, offset)."""
    ok, event = decode_value(F.col("value"))
    return messages.dropDuplicates(["partition", "offset"]).select(
        *[event[f].alias(f) for f in EVENT_FIELDS],
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
    )


def with_payloads(decoded: DataFrame, latest: DataFrame, batch_id: Column, write_ts: Column) -> DataFrame:
    """Decoded events as raw filings, with the payload that ``latest`` has for their address."""
    return decoded.join(latest, "filing_url", "left").select(
        *EVENT_FIELDS, "kafka_partition", "kafka_offset", "raw_payload",
        batch_id.cast("string").alias("batch_id"),
        write_ts.cast("timestamp").alias("bronze_write_timestamp"),
        F.col("raw_payload").isNotNull().alias("fetch_success"),
    )


def raw_filings(messages: DataFrame, documents: DataFrame, batch_id: Column, write_ts: Column) -> DataFrame:
    """Decoded events with their fetched document; one row per distinct (partition, offset)."""
    decoded = decoded_events(messages)
    # Payloads are large: only those that these events point at are compared and joined.
    wanted = documents.join(decoded.select("filing_url").distinct(), "filing_url", "left_semi")
    return with_payloads(decoded, latest_documents(wanted), batch_id, write_ts)


def raw_filings_as_landed(messages: DataFrame, documents: DataFrame, batch_id: Column) -> DataFrame:
    """Raw filings as they landed when each message was written, with the latest document fetched by then."""
    position = ["kafka_partition", "kafka_offset"]
    times = messages.groupBy(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset")).agg(
        F.min("timestamp").alias("bronze_write_timestamp"), F.min(batch_id.cast("string")).alias("batch_id"))
    decoded = decoded_events(messages).join(times, position)
    fetches = documents.where("raw_payload is not null")
    known = decoded.select(*position, "filing_url", "bronze_write_timestamp").join(fetches.select("filing_url", "fetched_at"), "filing_url").where(
        "fetched_at <= bronze_write_timestamp").groupBy(*position).agg(F.max("fetched_at").alias("fetched_at"))
    payloads = fetches.groupBy("filing_url", "fetched_at").agg(F.max("raw_payload").alias("raw_payload"))
    return decoded.join(known, position, "left").join(payloads, ["filing_url", "fetched_at"], "left").select(
        *EVENT_FIELDS, *position, "raw_payload", "batch_id", "bronze_write_timestamp", F.col("raw_payload").isNotNull().alias("fetch_success"))
