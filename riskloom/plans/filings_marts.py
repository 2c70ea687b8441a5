"""Filings dashboard and company views over the enriched layer, plus the second-tier company analytics.

Time windows use ``as_of`` (a parameter standing for today) rather than the clock, so a view can be
rebuilt for any day. Per-ticker and per-company windows partition by that key; 90-day means use a day
range frame on the filed day number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.config import FilingsRules, RunContext
from riskloom.functions.columns import iso_date, severity_rank
from riskloom.operators.passages import flag_evidence, sections, text_search
from riskloom.operators.sentiment import chunked_sentiment
from riskloom.operators.text import document_features
from riskloom.operators.wording import signal_weeks, text_changes
from riskloom.plans.filings import FilingsJob
from riskloom.sources.tables import read_table

SEVERITY_5 = ("critical", "high", "medium", "low")


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return FilingsJob(spark, source_dir).enriched


def _as_of(as_of: dt.date | None) -> Column:
    return F.lit(as_of or RunContext().filings_as_of).cast("date")


def filing_live_feed(spark: SparkSession, source_dir: str, top: int = 50) -> DataFrame:
    """The most recently enriched filings."""
    e = _enriched(spark, source_dir).withColumn("filed", iso_date("filed_date"))
    return (
        e.orderBy(F.col("enrichment_timestamp").desc(), F.col("filed").desc_nulls_last(), F.col("filing_id"))
        .limit(top)
        .select(
            "filing_type", "company_name", "ticker", F.col("filed").alias("filed_date"), "sentiment_label",
            F.round("sentiment_score", 4).alias("sentiment_score"), "anomaly_count", "alert_severity",
            "enrichment_timestamp",
        )
    )


def filing_alert_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every filing that raised an alert, most severe first, then newest filed."""
    e = _enriched(spark, source_dir).where("alert_triggered").withColumn("filed", iso_date("filed_date"))
    return e.orderBy(severity_rank("alert_severity", SEVERITY_5), F.col("filed").desc_nulls_last()).select(
        "alert_severity", "company_name", "ticker", "filing_type", F.col("filed").alias("filed_date"),
        "anomaly_flags", "anomaly_count", "sentiment_label", F.round("sentiment_score", 4).alias("sentiment_score"),
    )


def rolling_mean_of_last_rows(
    df: DataFrame, key: str, day: str, tie: str, value: str, rows: int = 7, block: int = 1 << 16
) -> DataFrame:
    """Adds ``_rolling``: mean of ``value`` over this row and up to ``rows - 1`` preceding rows of its key.

    Rows are ordered by (day, tie). Instead of one window partition per key (a key with a large share of
    rows would sort in one task), rows get a position from per-(key, day) counts and a numbering inside
    their day only. Positions are cut into blocks of ``block`` rows, each a window partition of its own; the last
    ``rows - 1`` rows of a block are copied into the next one, which needs them for its first means.
    """
    per_day = df.groupBy(key, day).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    starts = per_day.select(key, day, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(key, day).orderBy(tie)
    numbered = df.join(starts, [key, day], "left").withColumn("_pos", F.col("_start") + F.row_number().over(inside) - 1)
    own = F.floor(F.col("_pos") / block)
    copied = F.col("_pos") % block >= block - (rows - 1)
    blocks = numbered.withColumn("_block", F.explode(F.when(copied, F.array(own, own + 1)).otherwise(F.array(own))))
    last = Window.partitionBy(key, "_block").orderBy("_pos").rowsBetween(1 - rows, 0)
    return blocks.withColumn("_rolling", F.avg(value).over(last)).where(F.col("_block") == own).drop("_start", "_pos", "_block")


def sentiment_trend(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per ticker, filings of the last 90 days with a rolling mean over the last seven filings."""
    e = _enriched(spark, source_dir).withColumn("filed", iso_date("filed_date"))
    kept = e.where(
        (F.col("filed") >= F.date_sub(_as_of(as_of), 90)) & F.col("ticker").isNotNull() & (F.col("ticker") != "")
    )
    rolled = rolling_mean_of_last_rows(kept, "ticker", "filed", "filing_id", "sentiment_score")
    return rolled.select(
        "company_name", "ticker", F.col("filed").alias("filed_date"), "sentiment_label",
        F.round("sentiment_score", 4).alias("sentiment_score"),
        F.round("_rolling", 4).alias("rolling_7day_avg_sentiment"),
        "anomaly_count", "alert_severity",
    ).orderBy("ticker", F.col("filed_date").desc())


def filing_volume_by_day(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Filings per filed day and form over the last 30 days, with the day's total."""
    e = _enriched(spark, source_dir).withColumn("filed", iso_date("filed_date"))
    recent = e.where(F.col("filed") >= F.date_sub(_as_of(as_of), 30))
    agg = recent.groupBy(F.col("filed").alias("filed_date"), "filing_type").agg(
        F.count(F.lit(1)).alias("filing_count"),
        F.round(F.avg("sentiment_score"), 4).alias("avg_sentiment"),
        F.count_if(F.col("alert_triggered")).alias("alerts_triggered"),
    )
    day = Window.partitionBy("filed_date")
    return agg.select(
        "filed_date", "filing_type", "filing_count",
        F.sum("filing_count").over(day).cast("bigint").alias("total_filings_that_day"),
        "avg_sentiment", "alerts_triggered",
    ).orderBy(F.col("filed_date").desc(), F.col("filing_count").desc())


def top_risk_companies(spark: SparkSession, source_dir: str, top: int = 25) -> DataFrame:
    """Companies with the most filing alerts."""
    s = FilingsJob(spark, source_dir).company_summary.where(F.col("total_filings") > 0)
    return (
        s.orderBy(F.col("total_alerts").desc(), F.col("critical_alerts").desc(), F.col("cik").asc())
        .limit(top)
        .select(
            "company_name", "ticker", "total_filings", "total_alerts", "critical_alerts",
            F.round("avg_sentiment", 4).alias("avg_sentiment"),
            F.round(F.col("total_alerts") / F.col("total_filings"), 4).alias("alert_rate_per_filing"),
        )
    )


def sentiment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filings per sentiment label with their share of all filings."""
    e = _enriched(spark, source_dir)
    total = e.select(F.count(F.lit(1))).scalar()
    agg = e.groupBy("sentiment_label").agg(
        F.count(F.lit(1)).alias("filing_count"), F.round(F.avg("sentiment_score"), 4).alias("avg_confidence_score")
    )
    return agg.select(
        "sentiment_label", "filing_count",
        F.round(F.lit(100.0) * F.col("filing_count") / total, 2).alias("percentage"),
        "avg_confidence_score",
    ).orderBy(F.col("filing_count").desc())


def recent_alerts_feed(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Alerts on filings filed in the last seven days, newest first."""
    e = _enriched(spark, source_dir).withColumn("filed", iso_date("filed_date"))
    recent = e.where(F.col("alert_triggered") & (F.col("filed") >= F.date_sub(_as_of(as_of), 7)))
    return recent.orderBy(
        F.col("filed").desc(), severity_rank("alert_severity", SEVERITY_5), "filing_id"
    ).select(
        "filing_id", "company_name", "ticker", "filing_type", F.col("filed").alias("filed_date"),
        "alert_severity", "anomaly_flags", "sentiment_label",
    )


def filing_severity_tally(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched filings and alerts per severity."""
    return _enriched(spark, source_dir).groupBy("alert_severity").agg(
        F.count(F.lit(1)).alias("filings"), F.count_if(F.col("alert_triggered")).alias("alerts")
    )


def with_sentiment_delta(enriched: DataFrame, drop_threshold: float) -> DataFrame:
    """Adds company_mean_90d (same cik, filed 90..1 days before), sentiment_delta and sentiment_drop.

    Filings are first summed per (cik, filed day); the 90-day range frame then runs over at most one row
    per day of each company, so a company with a large share of all filings never lands in one task as
    raw rows. The day sums are joined back to the filings.
    """
    e = enriched.withColumn("filed", iso_date("filed_date")).withColumn("_day", F.unix_date(F.col("filed")))
    daily = (
        e.where(F.col("filed").isNotNull())
        .groupBy("cik", "_day")
        .agg(F.sum("sentiment_score").alias("_s"), F.count("sentiment_score").alias("_n"))
    )
    w = Window.partitionBy("cik").orderBy("_day").rangeBetween(-90, -1)
    prior = daily.select("cik", "_day", F.sum("_s").over(w).alias("_ps"), F.sum("_n").over(w).alias("_pn"))
    out = e.join(prior, ["cik", "_day"], "left")
    out = out.withColumn("company_mean_90d", F.when(F.col("_pn") > 0, F.col("_ps") / F.col("_pn")))
    out = out.withColumn("sentiment_delta", F.col("sentiment_score") - F.col("company_mean_90d"))
    out = out.withColumn("sentiment_drop", F.coalesce(F.col("sentiment_delta") <= drop_threshold, F.lit(False)))
    return out.drop("_ps", "_pn")


def sentiment_delta_90d(spark: SparkSession, source_dir: str, drop_threshold: float | None = None) -> DataFrame:
    """Each filing's sentiment against its company's mean over the previous 90 days."""
    cut = FilingsRules().drop_threshold if drop_threshold is None else drop_threshold
    d = with_sentiment_delta(_enriched(spark, source_dir), cut)
    return d.select(
        "filing_id", "cik", F.col("filed").alias("filed_date"), "sentiment_score", "company_mean_90d",
        "sentiment_delta", "sentiment_drop",
    )


def delta_alert_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Severity that also weighs a sharp sentiment drop, with a low level and a sixth flag."""
    rules = FilingsRules()
    d = with_sentiment_delta(_enriched(spark, source_dir), rules.drop_threshold)
    flags = F.when(F.col("sentiment_drop"), F.concat(F.col("anomaly_flags"), F.array(F.lit("sentiment_drop")))).otherwise(
        F.col("anomaly_flags")
    )
    d = d.withColumn("flags6", flags)
    n = F.size("flags6")
    delta = F.col("sentiment_delta")
    triggered = (n > 0) | F.coalesce(F.col("sentiment_label") == "negative", F.lit(False))
    severity = (
        F.when(F.array_contains("flags6", "going_concern") | (n >= 3), "critical")
        .when((n == 2) | F.coalesce(delta <= rules.drop_threshold, F.lit(False)), "high")
        .when((n == 1) | F.coalesce(delta <= rules.medium_drop, F.lit(False)), "medium")
        .when(triggered, "low")
        .otherwise("none")
    )
    return d.select(
        "filing_id", "ingestion_id", "sentiment_delta", F.col("flags6").alias("anomaly_flags"),
        n.cast("int").alias("anomaly_count"), triggered.alias("alert_triggered"), severity.alias("alert_severity"),
    )


def company_risk_rollup(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily company view: 30/90-day sentiment, trend, alerts, last filing and a high-risk flag."""
    day = _as_of(as_of)
    job = FilingsJob(spark, source_dir)
    e = job.enriched.withColumn("filed", iso_date("filed_date")).where(F.col("filed") <= day)
    in30 = F.col("filed") > F.date_sub(day, 30)
    in90 = F.col("filed") > F.date_sub(day, 90)
    last = F.struct("filed", "filing_id", "company_name", "ticker", "filing_type", "sentiment_label")
    agg = e.groupBy("cik").agg(
        F.count_if(in30).cast("int").alias("filings_count_30d"),
        F.avg(F.when(in30, F.col("sentiment_score"))).alias("avg_sentiment_30d"),
        F.avg(F.when(in90, F.col("sentiment_score"))).alias("avg_sentiment_90d"),
        F.count_if(in30 & F.col("alert_triggered")).cast("int").alias("total_alerts_30d"),
        F.max(last).alias("last"),
    )
    band = FilingsRules().trend_band
    diff = F.col("avg_sentiment_30d") - F.col("avg_sentiment_90d")
    trend = F.when(diff > band, "improving").when(diff < -band, "deteriorating").otherwise("stable")
    out = agg.select(
        "cik", F.col("last.company_name").alias("company_name"), F.col("last.ticker").alias("ticker"),
        day.alias("summary_date"), "filings_count_30d", "avg_sentiment_30d", "avg_sentiment_90d",
        trend.alias("sentiment_trend"), "total_alerts_30d",
        F.col("last.filed").alias("last_filing_date"), F.col("last.filing_type").alias("last_filing_type"),
        F.col("last.sentiment_label").alias("last_sentiment_label"),
    ).withColumn("high_risk_flag", (F.col("sentiment_trend") == "deteriorating") & (F.col("total_alerts_30d") > 3))
    return job.lake.overwrite(out, "gold/company_daily_rollup")


def long_document_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment of whole documents from every 1,000-character chunk, confidence weighted."""
    job = FilingsJob(spark, source_dir)
    filings = job.parsed.select("ingestion_id", F.md5("raw_text").alias("text_id"), "raw_text")
    # A text is scored once, whatever number of filings have it.
    texts = filings.where("text_id is not null").dropDuplicates(["text_id"])
    scored = chunked_sentiment(texts, "raw_text", "text_id", [])
    return filings.join(scored, "text_id", "left").select(
        "ingestion_id", F.coalesce("chunks", F.lit(0)).alias("chunks"),
        F.coalesce("sentiment_label", F.lit("neutral")).alias("sentiment_label"),
        F.coalesce("sentiment_score", F.lit(0.5)).alias("sentiment_score"),
    )


def filing_feed_24h(
    spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Every filing filed since 24 hours before ``as_of``, newest first. A filing counts from midnight UTC of its day."""
    feed = FilingsJob(spark, source_dir).enriched.withColumn("filed_date", iso_date("filed_date"))
    since = int((as_of - dt.timedelta(hours=24)).timestamp())
    return feed.where(F.unix_date("filed_date").cast("long") * 86_400 >= since).select(
        "company_name", "ticker", "filing_type", "filed_date", "sentiment_label", "sentiment_score", "anomaly_count",
        "alert_severity", "alert_triggered",
    ).orderBy(F.desc("filed_date"))


def filing_text_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much the wording of each filing changed against the company's previous filing of the same type."""
    job = FilingsJob(spark, source_dir)
    return text_changes(job.parsed, materialize=lambda words: job.lake.checkpoint(words, "filing_words"))


def risk_signal_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weeks in which many companies raise the same red flag, against how common it was before."""
    return signal_weeks(FilingsJob(spark, source_dir).parsed)


def _filing_texts(job: FilingsJob) -> DataFrame:
    """Each fetched document of a valid filing once, with its whole text."""
    return job.parsed.where("filing_url is not null and raw_text is not null").select(
        "filing_url", "raw_text").dropDuplicates(["filing_url"])


def filing_flag_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The passages behind every red flag of every filing."""
    return flag_evidence(_filing_texts(FilingsJob(spark, source_dir)))


def filing_text_search(spark: SparkSession, source_dir: str, query: str = "material weakness investigation") -> DataFrame:
    """Filings that hold words of ``query``, best match first."""
    job = FilingsJob(spark, source_dir)
    return text_search(_filing_texts(job), query, materialize=lambda counts: job.lake.checkpoint(counts, "word_counts"))


def filing_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fetched document split into its numbered items."""
    documents = document_features(read_table(spark, source_dir, "filing_documents"))
    return sections(documents.select("filing_url", "fetched_at", "raw_text"))
