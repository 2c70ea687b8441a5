"""Filing document text: cleaning, word count, section flags, keyword flags and severity.

All of it is regular-expression and array work on Column expressions, so a document is parsed once,
inside whole-stage code generation, with no Python worker. ``(?U)`` makes ``\\s`` Unicode aware so
letters such as ``é`` survive the symbol strip.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.sentiment import score_sentiment

MAX_TEXT_CHARS = 500_000

TAG = r"<[^>]*>"
WHITESPACE_RUN = r"(?U)\s+"
NOT_KEPT = r"(?U)[^\p{L}\p{M}\p{N}_\s.,;:!?()\-]"
RISK_SECTION = r"(?U)risk\s+factors|item\s+1a"
FORWARD_LOOKING = r"(?sU)forward.looking\s+statements?|future\s+results|may\s+differ\s+materially"

# Red-flag categories and the phrases that reveal them, in report order.
KEYWORD_CATEGORIES: list[tuple[str, list[str]]] = [
    ("going_concern", ["going concern", "substantial doubt", "ability to continue", "doubt about ability"]),
    ("earnings_restatement", ["restate", "restatement", "material weakness", "accounting error", "prior period"]),
    ("sudden_ceo_change", [
        "chief executive officer resigned", "ceo resigned", "president resigned",
        "chief financial officer resigned", "cfo resigned", "departure of",
    ]),
    ("legal_proceedings", [
        "securities class action", "derivative lawsuit", "regulatory investigation", "sec investigation",
        "doj investigation", "criminal charges",
    ]),
    ("options_volume_spike", ["unusual trading", "unusual volume", "trading activity"]),
]


def clean_text(payload: Column) -> Column:
    """Tags → space, whitespace runs → one space and trimmed, other symbols → space."""
    no_tags = F.regexp_replace(payload, TAG, " ")
    collapsed = F.trim(F.regexp_replace(no_tags, WHITESPACE_RUN, " "))
    return F.regexp_replace(collapsed, NOT_KEPT, " ")


def published_text() -> Column:
    """The part of ``raw_text`` that reports show and search; stored tables keep the whole text."""
    return F.substring("raw_text", 1, MAX_TEXT_CHARS)


def word_count(text: Column) -> Column:
    """Words of a cleaned text, where spaces are the only whitespace."""
    return F.size(F.array_remove(F.split(text, " "), "")).cast("int")


def document_features(df: DataFrame, payload_col: str = "raw_payload") -> DataFrame:
    """Adds raw_text, word_count, has_risk_section, has_forward_looking and parse_error."""
    payload = F.col(payload_col)
    empty = payload.isNull() | (payload == "")
    staged = df.withColumn("_clean", F.when(~empty, clean_text(payload))).withColumn("_small", F.lower("_clean"))
    lower = F.col("_small")
    # A plain search for a word that each pattern needs spares most texts the slower pattern.
    may_have = lambda *words: reduce(or_, [lower.contains(w) for w in words])
    return staged.select(
        "*",
        F.when(~empty, F.col("_clean")).alias("raw_text"),
        F.when(empty, F.lit(0)).otherwise(word_count(F.col("_clean"))).alias("word_count"),
        F.coalesce(~empty & may_have("factors", "1a") & lower.rlike(RISK_SECTION), F.lit(False)).alias("has_risk_section"),
        F.coalesce(~empty & may_have("looking", "future", "differ") & lower.rlike(FORWARD_LOOKING), F.lit(False)).alias("has_forward_looking"),
        F.when(empty, F.lit("empty_payload")).alias("parse_error"),
    ).drop("_clean", "_small")


def document_profiles(documents: DataFrame, scorer=None) -> DataFrame:
    """One row per document (address and ``payload_id``): text features, keyword flags and sentiment, computed once.

    Several events usually point at one document, so events join this table instead of re-parsing the
    payload once per event.
    """
    feats = document_features(documents).withColumn("_lower", F.lower(F.coalesce(published_text(), F.lit(""))))
    flagged = feats.withColumn("anomaly_flags", keyword_flags(F.col("_lower"), lowered=True))
    scored = score_sentiment(flagged, "raw_text", scorer)
    return scored.select(
        "filing_url", "payload_id", "raw_text", "word_count", "has_risk_section", "has_forward_looking", "parse_error",
        "anomaly_flags", "sentiment_label", "sentiment_score",
    )


def keyword_flags(
    text: Column, categories: list[tuple[str, list[str]]] = KEYWORD_CATEGORIES, lowered: bool = False
) -> Column:
    """Categories whose phrases occur in the lower-cased text, in category order; [] for no text."""
    lower = F.coalesce(text, F.lit("")) if lowered else F.lower(F.coalesce(text, F.lit("")))
    hits = []
    for name, phrases in categories:
        found = F.lit(False)
        for p in phrases:
            found = found | lower.contains(p)
        hits.append(F.when(found, F.lit(name)))
    return F.array_compact(F.array(*hits))


def filing_severity(flags: Column, label: Column) -> Column:
    """critical: going concern or ≥ 3 flags; high: ≥ 2 flags or negative; medium: ≥ 1 flag; else none."""
    n = F.size(flags)
    return (
        F.when(F.array_contains(flags, "going_concern") | (n >= 3), "critical")
        .when((n >= 2) | (label == "negative"), "high")
        .when(n >= 1, "medium")
        .otherwise("none")
    )


def alert_triggered(flags: Column, label: Column) -> Column:
    return (F.size(flags) > 0) | F.coalesce(label == "negative", F.lit(False))


def sentiment_category(label: Column, score: Column) -> Column:
    return (
        F.when(score >= 0.8, F.concat(F.lit("strong_"), label))
        .when(score >= 0.6, F.concat(F.lit("mild_"), label))
        .otherwise(F.lit("neutral"))
    )
