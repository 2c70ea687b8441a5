"""Document cleaning, section flags, keyword flags, severity and sentiment on texts written here.

All document texts below are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import sentiment as S
from riskloom.operators import text as T


def _docs(spark, payloads):
    return spark.createDataFrame([(f"u{i}", p) for i, p in enumerate(payloads)], "filing_url string, raw_payload string")


def test_cleaning_steps(spark):
    payload = "<html><b>Café</b>\n\n  Item   1A.\tRisk   Factors — costs €5 <br>ok</html>"
    r = T.document_features(_docs(spark, [payload])).collect()[0]
    assert r["raw_text"] == "Café Item 1A. Risk Factors   costs  5 ok"
    assert r["word_count"] == 8
    assert r["has_risk_section"] is True
    assert r["parse_error"] is None


def test_empty_and_null_payload(spark):
    rows = T.document_features(_docs(spark, ["", None, "<p></p>"])).collect()
    assert [r["parse_error"] for r in rows] == ["empty_payload", "empty_payload", None]
    assert [r["raw_text"] for r in rows] == [None, None, ""]
    assert [r["word_count"] for r in rows] == [0, 0, 0]
    assert not any(r["has_risk_section"] or r["has_forward_looking"] for r in rows)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("This report has forward-looking statements.", True),
        ("forward looking statement", True),
        ("Future   results may vary", True),
        ("Outcomes may differ materially", True),
        ("forwardlooking statements", False),
        ("nothing here", False),
    ],
)
def test_forward_looking(spark, text, expected):
    r = T.document_features(_docs(spark, [text])).collect()[0]
    assert r["has_forward_looking"] is expected


def test_long_texts_are_kept_whole_and_shown_in_part(spark):
    long_text = "word " * 120_000
    r = T.document_features(_docs(spark, [long_text])).withColumn("shown", T.published_text()).collect()[0]
    assert r["word_count"] == 120_000
    assert r["raw_text"] == long_text.strip()
    assert r["shown"] == r["raw_text"][:T.MAX_TEXT_CHARS]


def test_keyword_flags_order_case_and_empty(spark):
    df = spark.createDataFrame(
        [("Unusual TRADING seen; the CFO Resigned; Substantial Doubt remains",), ("",), (None,), ("we will restated",)],
        "t string",
    )
    got = [r["f"] for r in df.select(T.keyword_flags(F.col("t")).alias("f")).collect()]
    assert got == [["going_concern", "sudden_ceo_change", "options_volume_spike"], [], [], ["earnings_restatement"]]


@pytest.mark.parametrize(
    "flags,label,expected",
    [
        (["going_concern"], "positive", "critical"),
        (["a", "b", "c"], "neutral", "critical"),
        (["a", "b"], "positive", "high"),
        ([], "negative", "high"),
        (["a"], "neutral", "medium"),
        ([], "positive", "none"),
    ],
)
def test_filing_severity(spark, flags, label, expected):
    df = spark.createDataFrame([(flags, label)], "f array<string>, l string")
    r = df.select(T.filing_severity(F.col("f"), F.col("l")).alias("s"),
                  T.alert_triggered(F.col("f"), F.col("l")).alias("a")).collect()[0]
    assert r["s"] == expected
    assert r["a"] is (bool(flags) or label == "negative")


def test_sentiment_category(spark):
    df = spark.createDataFrame([("positive", 0.8), ("negative", 0.6), ("neutral", 0.95), ("positive", 0.59)], "l string, s double")
    got = [r["c"] for r in df.select(T.sentiment_category(F.col("l"), F.col("s")).alias("c")).collect()]
    assert got == ["strong_positive", "mild_negative", "strong_neutral", "neutral"]


def test_sentiment_blank_falls_back_to_neutral(spark):
    df = spark.createDataFrame([("   ",), ("",), (None,)], "t string")
    rows = S.score_sentiment(df, "t").collect()
    assert [(r["sentiment_label"], r["sentiment_score"]) for r in rows] == [("neutral", 0.5)] * 3


def test_sentiment_labels_and_range(spark):
    texts = ["Strong growth and record profit; dividend increased.", "Impairment, losses and litigation; decline.",
             "The board met on Tuesday.", "growthy declines"]
    rows = S.score_sentiment(spark.createDataFrame([(t,) for t in texts], "t string"), "t").collect()
    labels = [r["sentiment_label"] for r in rows]
    assert labels[:3] == ["positive", "negative", "neutral"]
    assert labels[3] == "neutral"  # tone words count only as whole words
    assert all(0.0 <= r["sentiment_score"] <= 1.0 for r in rows)


def test_sentiment_uses_first_thousand_characters(spark):
    text = "x " * 600 + "growth growth growth growth"
    r = S.score_sentiment(spark.createDataFrame([(text,)], "t string"), "t").collect()[0]
    assert r["sentiment_label"] == "neutral"


def test_pluggable_scorer_and_failure_fallback(spark):
    import pandas as pd

    def model(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"label": ["POSITIVE"] * len(texts), "score": [0.912345] * len(texts)})

    def broken(texts: pd.Series) -> pd.DataFrame:
        raise RuntimeError("model unavailable")

    df = spark.createDataFrame([("fine text",), ("",)], "t string")
    ok = S.score_sentiment(df, "t", model).collect()
    assert [(r["sentiment_label"], r["sentiment_score"]) for r in ok] == [("positive", 0.9123), ("neutral", 0.5)]
    bad = S.score_sentiment(df, "t", broken).collect()
    assert [(r["sentiment_label"], r["sentiment_score"]) for r in bad] == [("neutral", 0.5)] * 2


def test_chunked_sentiment_chunks(spark):
    df = spark.createDataFrame([("k1", "a" * 2500), ("k2", ""), ("k3", None), ("k4", "growth " * 10)], "k string, t string")
    out = {r["k"]: r for r in S.chunked_sentiment(df, "t", "k", []).collect()}
    assert [out[k]["chunks"] for k in ("k1", "k2", "k3", "k4")] == [3, 0, 0, 1]
    assert (out["k2"]["sentiment_label"], out["k2"]["sentiment_score"]) == ("neutral", 0.5)
    assert out["k4"]["sentiment_label"] == "positive"


def test_each_text_is_searched_once_per_tone(spark, capsys):
    texts = spark.createDataFrame([("strong growth despite an impairment",)], "t string")
    S.score_sentiment(texts, "t").explain()
    assert capsys.readouterr().out.count("impairment") == 1
