"""Wording of filings over time: change against the previous filing, and red flags that many companies raise at once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import iso_date
from riskloom.operators.text import KEYWORD_CATEGORIES, MAX_TEXT_CHARS, keyword_flags

WORD = r"([\p{L}\p{Nd}\p{M}]+)"
BETWEEN_WORDS = r"[^\p{L}\p{Nd}\p{M}]+"


def dated_filings(parsed: DataFrame) -> DataFrame:
    """Parsed filings of known companies with a real filing date, as ``filed_on``."""
    return parsed.where("cik <> ''").withColumn("filed_on", iso_date("filed_date")).where("filed_on is not null")


def text_changes(parsed: DataFrame, materialize: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """How much the words of each filing differ from the company's previous filings of the same type.

    One row per distinct text of a company, type and day. The previous day is the last earlier one with such a filing.
    Of several filings on that day the most similar counts, and a word is new if none of them has it. Texts are compared
    as sets of words, within one company and type only. ``materialize`` stores the word sets, which are read three times.
    """
    filing = ["cik", "filing_type", "filed_on"]
    texts = dated_filings(parsed).select(*filing, F.lower("raw_text").alias("text"), F.md5("raw_text").alias("text_id")).dropDuplicates([*filing, "text_id"])
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(1)))
    rows = materialize(texts.select(*filing, "text_id", words.alias("words")).where(F.size("words") > 0))
    order = Window.partitionBy("cik", "filing_type").orderBy("filed_on")
    days = rows.select(*filing).distinct().withColumn("previous_date", F.lag("filed_on").over(order))
    now = rows.join(days, filing)
    earlier = rows.withColumnRenamed("filed_on", "previous_date")
    same = ["cik", "filing_type", "previous_date"]
    common = F.size(F.array_intersect("words", "old_words"))
    likeness = common / (F.size("words") + F.size("old_words") - common)
    pairs = now.join(earlier.select(*same, F.col("words").alias("old_words")), same)
    best = pairs.groupBy(*filing, "text_id").agg(F.max(likeness).alias("similarity"))
    known = earlier.join(days.select(*same).distinct(), same).select(*same, F.explode("words").alias("word")).groupBy(*same).agg(
        F.collect_set("word").alias("known_words"))
    return now.join(best, [*filing, "text_id"], "left").join(known, same, "left").select(
        "cik", "filing_type", F.col("filed_on").alias("filed_date"), F.size("words").cast("long").alias("distinct_words"), "previous_date",
        "similarity", F.size(F.array_except("words", "known_words")).cast("long").alias("new_words"))


def signal_weeks(parsed: DataFrame) -> DataFrame:
    """Per week and red flag the share of filing companies that raise it, beside the share over all earlier weeks.

    Weeks begin on Monday. Earlier weeks in which nobody raised the flag count with their filing companies.
    """
    whole = F.when(F.length("raw_text") > MAX_TEXT_CHARS, keyword_flags(F.col("raw_text"))).otherwise(F.col("anomaly_flags"))
    rows = dated_filings(parsed).select("cik", F.date_trunc("week", "filed_on").cast("date").alias("week_start"), whole.alias("flags"))
    filing = rows.groupBy("week_start").agg(F.count_distinct("cik").alias("filing_companies"))
    raised = rows.select("cik", "week_start", F.explode("flags").alias("anomaly_flag")).groupBy("week_start", "anomaly_flag").agg(
        F.count_distinct("cik").alias("companies"))
    every = filing.withColumn("anomaly_flag", F.explode(F.array(*[F.lit(name) for name, _ in KEYWORD_CATEGORIES])))
    grid = every.join(raised, ["week_start", "anomaly_flag"], "left").na.fill(0, ["companies"])
    before = Window.partitionBy("anomaly_flag").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    shares = grid.select(
        "week_start", "anomaly_flag", "companies", "filing_companies", (F.col("companies") / F.col("filing_companies")).alias("share"),
        (F.sum("companies").over(before) / F.sum("filing_companies").over(before)).alias("earlier_share"))
    return shares.where("companies > 0")
