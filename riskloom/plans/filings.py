"""The filings job: hits → events → raw (stream) → parsed / quarantine → enriched → company summary.

``FilingsJob`` persists each layer in the lake. In a lake at a lasting address every run adds only what is new, so a second
run over the same input changes no row count. The raw layer comes from the topic stream
(``land_raw_stream``) or, for batch reprocessing, from the same decode applied to the whole topic table.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import FilingsRules, RunContext
from riskloom.functions.columns import stable_id
from riskloom.operators import events as E, quality as Q, text as T
from riskloom.sinks.lake import Lake
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming import raw_filings as S, replay as P

log = logging.getLogger(__name__)

PARSED_COLUMNS = [
    "filing_id", "ingestion_id", "company_name", "ticker", "cik", "filing_type", "filed_date",
    "period_of_report", "raw_text", "word_count", "has_risk_section", "has_forward_looking", "is_amended",
    "processed_timestamp",
]
ENRICHED_COLUMNS = [
    "filing_id", "ingestion_id", "company_name", "ticker", "cik", "filing_type", "filed_date",
    "period_of_report", "word_count", "sentiment_label", "sentiment_score", "sentiment_category",
    "anomaly_flags", "anomaly_count", "alert_triggered", "alert_severity", "enrichment_timestamp",
]
QUARANTINE_COLUMNS = ["ingestion_id", "error_timestamp", "error_type", "error_message", "raw_payload", "retry_count"]
POSITION = ["kafka_partition", "kafka_offset"]
RAW_COLUMNS = [*E.EVENT_FIELDS, "kafka_partition", "kafka_offset", "raw_payload", "batch_id",
               "bronze_write_timestamp", "fetch_success"]


def parse_valid(raw: DataFrame, profiles: DataFrame, run_ts) -> DataFrame:
    """Parsed filing rows from valid raw rows, with the text profile of their document.

    ``filing_id`` derives from the topic position, so a rerun gives the same id. A row without a fetched
    document gets the empty-payload profile: no text, 0 words, no flags, neutral sentiment.
    """
    valid = raw.where(Q.is_valid()).withColumn("payload_id", F.md5("raw_payload")).drop("raw_payload")
    valid = valid.join(profiles, ["filing_url", "payload_id"], "left")
    return valid.select(
        stable_id(F.lit("filing"), "kafka_partition", "kafka_offset").alias("filing_id"),
        "ingestion_id", "company_name", "ticker", "cik", "filing_type", "filed_date", "period_of_report",
        "raw_text",
        F.coalesce(F.col("word_count"), F.lit(0)).alias("word_count"),
        F.coalesce(F.col("has_risk_section"), F.lit(False)).alias("has_risk_section"),
        F.coalesce(F.col("has_forward_looking"), F.lit(False)).alias("has_forward_looking"),
        F.coalesce(F.col("filing_type").endswith("/A"), F.lit(False)).alias("is_amended"),
        run_ts.alias("processed_timestamp"),
        "kafka_partition", "kafka_offset", "filing_url",
        F.coalesce(F.col("anomaly_flags"), F.array().cast("array<string>")).alias("anomaly_flags"),
        F.coalesce(F.col("sentiment_label"), F.lit("neutral")).alias("sentiment_label"),
        F.coalesce(F.col("sentiment_score"), F.lit(0.5)).alias("sentiment_score"),
    )


def enrich(parsed: DataFrame, run_ts) -> DataFrame:
    """Sentiment category, keyword flag count, alert trigger and severity per parsed filing."""
    flags, label = F.col("anomaly_flags"), F.col("sentiment_label")
    return parsed.select(
        "filing_id", "ingestion_id", "company_name", "ticker", "cik", "filing_type", "filed_date",
        "period_of_report", "word_count", "sentiment_label", "sentiment_score",
        T.sentiment_category(label, F.col("sentiment_score")).alias("sentiment_category"),
        "anomaly_flags",
        F.size(flags).cast("int").alias("anomaly_count"),
        T.alert_triggered(flags, label).alias("alert_triggered"),
        T.filing_severity(flags, label).alias("alert_severity"),
        run_ts.alias("enrichment_timestamp"),
    )


class FilingsJob:
    """One run of the filings job over a folder of delivered tables."""

    def __init__(self, spark: SparkSession, source_dir: str, lake: Lake | None = None,
                 ctx: RunContext | None = None, rules: FilingsRules = FilingsRules(), scorer=None):
        self.spark = spark
        self.source_dir = source_dir
        self.lake = lake or Lake.for_run(spark, "filings")
        self.ctx = ctx or RunContext()
        self.rules = rules
        self.scorer = scorer

    def source(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def run_ts(self):
        return F.lit(self.ctx.run_ts).cast("timestamp")

    # ---- events ---------------------------------------------------------------------------------
    PUBLISHED = "events/published_hits"
    EVENTS = "events/filing_events"
    TOPIC = "events/topic_messages"
    PARSED = "silver/parsed_filings"
    QUARANTINE = "silver/quarantine"
    HANDLED = "silver/handled_positions"
    ENRICHED = "gold/enriched_filings"

    def publish_new_hits(self) -> int:
        """One poll cycle: hits that no earlier poll has published become events and topic messages.

        A hit found late counts as new, whatever its poll time. What was published is noted last, so a poll that
        fails before is done again and replaces its own messages.
        """
        seen = ["_id", "poll_timestamp"]
        hits = self.source("search_hits")
        run = self.lake.next_run(self.PUBLISHED)
        if run:
            known = self.lake.read(self.PUBLISHED).select(*[F.col(c).alias(f"known{c}") for c in seen])
            same = F.lit(True)
            for c in seen:
                same = same & F.col(c).eqNullSafe(F.col(f"known{c}"))
            hits = hits.join(known, same, "left_anti")
        fresh = self.lake.checkpoint(hits, "polled_hits")
        n = fresh.count()
        if not n:
            return 0
        built = self.lake.checkpoint(
            E.hits_to_events(fresh, self.source("company_directory"), self.run_ts), "polled_events"
        )
        self.lake.put(E.event_messages(built), self.TOPIC, run)
        self.lake.put(built, self.EVENTS, run)
        self.lake.put(fresh.select(*seen), self.PUBLISHED, run)
        log.info("published %s filing events", n)
        return n

    @cached_property
    def events(self) -> DataFrame:
        """Every event published so far (after running one poll cycle)."""
        self.publish_new_hits()
        return self.lake.read(self.EVENTS)

    # ---- raw ------------------------------------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        """Raw filings from the whole topic table in one batch (same decode as the stream)."""
        rows = E.raw_filings(self.source("filing_events"), self.source("filing_documents"), F.lit("0"), self.run_ts)
        return self.lake.overwrite(rows, "raw/filings_batch")

    def land_raw_stream(self) -> DataFrame:
        topic = S.topic_stream(self.spark, table_path(self.source_dir, "filing_events"))
        return S.land_topic(
            self.spark, topic, self.source("filing_documents"), self.lake,
            self.lake.path("_checkpoints/raw_filings"),
        ).select(*RAW_COLUMNS)

    def replay(self, start_time: dt.datetime, servers: str | None = None, topic: str = "filing_events") -> DataFrame:
        """Messages of the topic from ``start_time`` on, from the broker at ``servers`` or else from the landed files.

        The raw filings get the positions they lack. After a stop, the same call goes on where the replay was.
        """
        stream = (
            P.broker_stream(self.spark, servers, topic, start_time) if servers
            else P.landed_messages_from(self.spark, table_path(self.source_dir, "filing_events"), start_time))
        return P.replay(stream, self.source("filing_documents"), self.lake, P.replay_table(start_time, topic if servers else "landed"))

    def retry_fetches(self) -> DataFrame:
        """Complete raw filings that landed without their document where it has been fetched since.

        Gives one row per raw filing without a document, with the earliest fetch. The latest payload goes into the stored
        row, and filings that were parsed without it are parsed and enriched again. Only folders with a completed row are
        rewritten, so a second retry on the same fetches changes nothing.
        """
        stored, batch = self.lake.read(S.RAW_TABLE), ("query", "batch")
        missing = self.lake.checkpoint(
            stored.where(~F.col("fetch_success")).select(*POSITION, *batch, "ingestion_id", "filing_url", "bronze_write_timestamp"), "without_document")
        fetches = self.source("filing_documents").where("raw_payload is not null").join(missing.select("filing_url"), "filing_url", "left_semi")
        found = self.lake.checkpoint(fetches.groupBy("filing_url").agg(
            F.min("fetched_at").alias("fetched_at"), F.max(F.struct("fetched_at", "raw_payload"))["raw_payload"].alias("payload")), "late_documents")
        completed = missing.join(found, "filing_url")
        whole = stored.join(completed.select(*POSITION, "payload"), POSITION, "left")
        whole = whole.withColumn("raw_payload", F.coalesce("raw_payload", "payload")).withColumn("fetch_success", F.col("raw_payload").isNotNull())
        self.lake.revise(whole.select(*stored.columns), S.RAW_TABLE, completed, batch)
        self.parse_again(completed.select(*POSITION))
        waited = F.floor((F.unix_micros("fetched_at") - F.unix_micros("bronze_write_timestamp")) / 1_000_000).cast("long")
        return missing.join(found.drop("payload"), "filing_url", "left").select(
            *POSITION, "ingestion_id", "filing_url", F.col("fetched_at").isNotNull().alias("recovered"), "fetched_at", waited.alias("wait_seconds"))

    def parse_again(self, positions: DataFrame) -> None:
        """Bring parsed and enriched filings up to date with their raw rows at ``positions``."""
        if not self.lake.exists(self.PARSED):
            return
        raw = S.read_raw(self.lake).join(positions, POSITION, "left_semi")
        fresh = self.lake.checkpoint(parse_valid(raw, self.profiles_of(raw), self.run_ts), "parsed_again")
        for table, new in ((self.PARSED, fresh), (self.ENRICHED, enrich(fresh, self.run_ts))):
            if self.lake.exists(table):
                stored = self.lake.read(table)
                changed = stored.select("filing_id", "run").join(fresh.select("filing_id"), "filing_id", "left_semi")
                rest = stored.join(fresh.select("filing_id"), "filing_id", "left_anti")
                self.lake.revise(rest.unionByName(new.join(changed, "filing_id")), table, changed)

    # ---- documents / parsed / quarantine ---------------------------------------------------------
    def profiles_of(self, raw: DataFrame) -> DataFrame:
        """Text profile of each distinct document that landed with ``raw``, built once."""
        landed = raw.where("raw_payload is not null and filing_url is not null").select(
            "filing_url", "raw_payload", F.md5("raw_payload").alias("payload_id"))
        return self.lake.checkpoint(T.document_profiles(landed.dropDuplicates(["filing_url", "payload_id"]), self.scorer), "document_profiles")

    def process(self, raw: DataFrame) -> int:
        """Validate and parse the raw rows that no earlier run has handled; returns how many there were.

        Valid rows are added to the parsed filings, the others to the quarantine. Their positions are written last. A run
        that fails before is repeated as a whole and replaces its own rows.
        """
        run = self.lake.next_run(self.HANDLED)
        if run:
            raw = raw.join(self.lake.read(self.HANDLED), POSITION, "left_anti").select(*raw.columns)
            if raw.isEmpty():
                return 0
            raw = self.lake.checkpoint(raw, "new_raw_filings")
        self.lake.put(parse_valid(raw, self.profiles_of(raw), self.run_ts), self.PARSED, run)
        self.lake.put(Q.quarantine_records(raw.where(~Q.is_valid()), self.run_ts), self.QUARANTINE, run)
        self.lake.put(raw.select(*POSITION), self.HANDLED, run)
        valid, invalid = (self.lake.read(t).where(F.col("run") == run).count() for t in (self.PARSED, self.QUARANTINE))
        log.info("validation: %s valid, %s quarantined", valid, invalid)
        return valid + invalid

    @cached_property
    def parsed(self) -> DataFrame:
        """All valid filings parsed so far; invalid ones go to the quarantine in the same step."""
        self.process(self.raw)
        return self.lake.read(self.PARSED).drop("run")

    @cached_property
    def quarantine(self) -> DataFrame:
        self.parsed
        return self.lake.read(self.QUARANTINE).drop("run")

    def close_recovered(self) -> DataFrame:
        """Take filings out of the quarantine whose accession a later, valid event has reported.

        Gives one row per filing that left, with the latest valid event in its place. The others stay as they are, and
        so do those whose address names no accession. A second call closes nothing until new events arrive.
        """
        self.parsed
        held = self.lake.read(self.QUARANTINE)
        times = self.source("filing_events").groupBy(
            F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset")).agg(F.min("timestamp").alias("reported_at"))
        events = lambda rows, *more: rows.select(*POSITION, E.accession_of(F.col("filing_url")).alias("accession"), *more).where("accession <> ''")
        lost = events(self.raw.join(held.select(*POSITION), POSITION, "left_semi"), "ingestion_id").join(times, POSITION)
        lost = self.lake.checkpoint(lost, "quarantined_accessions")
        valid = events(self.lake.read(self.PARSED), "filing_id").join(lost.select("accession"), "accession", "left_semi").join(times, POSITION)
        latest = valid.groupBy("accession").agg(F.max(F.struct("reported_at", "filing_id")).alias("latest"))
        closed = self.lake.checkpoint(lost.join(latest, "accession").where("latest.reported_at > reported_at"), "recovered_filings")
        gone = closed.select(*POSITION)
        self.lake.revise(held.join(gone, POSITION, "left_anti"), self.QUARANTINE, held.join(gone, POSITION, "left_semi"))
        waited = F.floor((F.unix_micros("latest.reported_at") - F.unix_micros("reported_at")) / 1_000_000).cast("long")
        return closed.select(
            *POSITION, "ingestion_id", "accession", "reported_at", F.col("latest.filing_id").alias("filing_id"),
            F.col("latest.reported_at").alias("recovered_at"), waited.alias("wait_seconds"))

    # ---- enriched / summary ---------------------------------------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        """All filings enriched so far, after those parsed since the last enrichment."""
        self.parsed
        last = self.lake.next_run(self.PARSED) - 1
        first = self.lake.next_run(self.ENRICHED)
        if last >= first:
            new = self.lake.read(self.PARSED).where(F.col("run") >= first)
            self.lake.put(enrich(new, self.run_ts), self.ENRICHED, last)
        table = self.lake.read(self.ENRICHED).drop("run") if last >= 0 else enrich(self.parsed, self.run_ts)
        tally = table.agg(
            F.count_if(F.col("alert_triggered")).alias("alerts"),
            F.count_if(F.col("alert_severity") == "critical").alias("critical"),
        ).first()
        log.info("enrichment: %s alerts, %s critical", tally["alerts"], tally["critical"])
        return table

    @cached_property
    def company_summary(self) -> DataFrame:
        agg = self.enriched.groupBy("cik", "company_name", "ticker").agg(
            F.count(F.lit(1)).alias("total_filings"),
            F.avg("sentiment_score").alias("avg_sentiment"),
            F.count_if(F.col("alert_triggered")).alias("total_alerts"),
            F.count_if(F.col("alert_severity") == "critical").alias("critical_alerts"),
        ).withColumn("summary_timestamp", self.run_ts)
        return self.lake.overwrite(agg, "gold/company_summary")

    def run(self) -> DataFrame:
        """Whole job: events, stream landing, validation, enrichment, summary; one row per layer."""
        published = self.events.count()
        raw = self.land_raw_stream()
        self.__dict__["raw"] = raw
        parsed, quarantined = self.parsed.count(), self.quarantine.count()
        counts = [
            ("events", published), ("raw", raw.count()), ("parsed", parsed), ("quarantine", quarantined),
            ("enriched", self.enriched.count()), ("company_summary", self.company_summary.count()),
        ]
        return self.spark.createDataFrame(counts, "layer string, row_count bigint")


# ---- query functions ------------------------------------------------------------------------------

def search_hits_to_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One filing event per polled search hit."""
    return FilingsJob(spark, source_dir).events.select(*E.EVENT_FIELDS)


def filing_event_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic messages for the built events: key ticker or UNKNOWN, value the event as JSON."""
    return E.event_messages(FilingsJob(spark, source_dir).events)


def raw_filings_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw filings table landed from the topic by the streaming job."""
    return FilingsJob(spark, source_dir).land_raw_stream()


def filing_topic_replay(
    spark: SparkSession, source_dir: str, start_time: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc),
    servers: str | None = None, topic: str = "filing_events",
) -> DataFrame:
    """Every message of the filings topic from the first one written at ``start_time`` on, for backfill."""
    return FilingsJob(spark, source_dir).replay(start_time, servers, topic)


def parsed_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid raw filings with clean text features."""
    return FilingsJob(spark, source_dir).parsed.withColumn("raw_text", T.published_text()).select(*PARSED_COLUMNS)


def filing_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw filings failing validation, with their error record."""
    return FilingsJob(spark, source_dir).quarantine.select(*QUARANTINE_COLUMNS)


def enriched_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment, red-flag phrases and alert severity per parsed filing."""
    return FilingsJob(spark, source_dir).enriched.select(*ENRICHED_COLUMNS)


def company_sentiment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filings, mean sentiment and alerts per company over the whole enriched history."""
    return FilingsJob(spark, source_dir).company_summary


def filings_stream_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole filings job; one row per layer with its row count."""
    return FilingsJob(spark, source_dir).run()


def quarantine_rate_check(spark: SparkSession, source_dir: str, threshold: float | None = None) -> DataFrame:
    """Share of raw filings quarantined, with an alarm above the threshold."""
    job = FilingsJob(spark, source_dir)
    limit = job.rules.quarantine_rate if threshold is None else threshold
    raw_rows = job.raw.select(F.count(F.lit(1))).scalar()
    out = job.quarantine.agg(F.count(F.lit(1)).alias("quarantined_rows")).select(
        raw_rows.alias("raw_rows"), "quarantined_rows",
        F.try_divide(F.col("quarantined_rows").cast("double"), raw_rows).alias("quarantine_rate"),
    ).withColumn("alarm", F.coalesce(F.col("quarantine_rate") > limit, F.lit(False)))
    if out.where("alarm").take(1):
        log.error("quarantine rate above %s", limit)
    return out


def document_text_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plain text, word count and section flags of every fetched document."""
    docs = read_table(spark, source_dir, "filing_documents")
    return T.document_features(docs).withColumn("raw_text", T.published_text()).select(
        "filing_url", "fetched_at", "raw_text", "word_count", "has_risk_section", "has_forward_looking", "parse_error"
    )


def filing_keyword_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Red-flag categories found in each parsed filing."""
    parsed = FilingsJob(spark, source_dir).parsed
    flags = F.col("anomaly_flags")
    return parsed.select(
        "ingestion_id", "filing_type", flags.alias("anomaly_flags"),
        F.size(flags).cast("int").alias("anomaly_count"),
        F.array_contains(flags, "going_concern").alias("has_going_concern"),
    )


def filing_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment label and confidence of each parsed filing."""
    parsed = FilingsJob(spark, source_dir).parsed
    return parsed.select("ingestion_id", "sentiment_label", "sentiment_score")


def filing_event_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every topic message decoded into the ten event fields."""
    return E.parse_messages(read_table(spark, source_dir, "filing_events"))


def directory_primary_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary document of every listed accession, the first listing winning."""
    return E.directory_documents(read_table(spark, source_dir, "company_directory")).select(
        "cik", "accession_number", "company_name", "ticker", "primary_document", "listed_count"
    )


def search_hit_filter(spark: SparkSession, source_dir: str, forms: tuple[str, ...] | None = None,
                      start_date: dt.date = dt.date(2024, 1, 1), end_date: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Search hits of the wanted forms filed within [start_date, end_date]."""
    wanted = list(forms or FilingsRules().forms)
    hits = read_table(spark, source_dir, "search_hits")
    filed = F.when(F.col("_source.file_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                   F.try_to_date(F.col("_source.file_date"), "yyyy-MM-dd"))
    out = hits.select("_id", E.hit_form(F.col("_source")).alias("form"), filed.alias("file_date"), "poll_timestamp")
    return out.where(F.col("form").isin(*wanted) & F.col("file_date").between(F.lit(start_date), F.lit(end_date)))


