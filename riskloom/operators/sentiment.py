"""Financial sentiment of filing text: a label (positive, negative, neutral) and its confidence.

Two scorers share one contract — the first 1,000 characters of the text, trimmed; blank text or a failed
scoring gives ('neutral', 0.5); otherwise the label with the highest probability and that probability
rounded to 4 places:

* the default word-list scorer is pure Column arithmetic (counts of tone words, softmax over three
  logits), so it runs inside code generation at full scan speed;
* any model can be plugged in as a pandas function ``texts -> DataFrame(label, score)``; it runs in
  ``mapInPandas`` on Arrow batches, loaded once per Python worker.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

log = logging.getLogger(__name__)

# Functions of this module run in Python workers; ship them by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_CHARS = 1000
LABELS = ("positive", "negative", "neutral")

# Tone words of the default scorer (lower case, whole words).
POSITIVE_WORDS = [
    "growth", "expansion", "approval", "dividend", "improved", "improvement", "increase", "increased",
    "strong", "stronger", "record", "profit", "profitable", "gain", "gains", "exceeded", "outperform",
    "upgrade", "opportunity", "opportunities", "momentum", "favorable", "robust", "success", "successful",
]
NEGATIVE_WORDS = [
    "decline", "declined", "impairment", "restructuring", "pressure", "loss", "losses", "weakness",
    "doubt", "litigation", "investigation", "resigned", "subpoena", "default", "downturn", "decrease",
    "adverse", "concern", "restate", "unfavorable", "deficit", "penalty", "fraud", "lawsuit", "violation",
]
WORD_WEIGHT = 0.6          # logit added per tone word
NEUTRAL_BIAS = 1.0         # logit of the neutral label


def scoring_window(text: Column) -> Column:
    return F.trim(F.substring(F.coalesce(text, F.lit("")), 1, WINDOW_CHARS))


def _tone_pattern(words: list[str]) -> str:
    """Whole-word alternation: a tone word not preceded or followed by another letter."""
    return r"(?U)(?<!\p{L})(" + "|".join(sorted(words, key=len, reverse=True)) + r")(?!\p{L})"


def word_list_sentiment(df: DataFrame, text_col: str) -> DataFrame:
    """``df`` plus sentiment_label and sentiment_score from the tone words in the scoring window of ``text_col``.

    The counts are columns of their own, so that each text is searched once per tone.
    """
    lower = F.lower(scoring_window(F.col(text_col)))
    counted = df.withColumns({
        "_positive": F.regexp_count(lower, F.lit(_tone_pattern(POSITIVE_WORDS))),
        "_negative": F.regexp_count(lower, F.lit(_tone_pattern(NEGATIVE_WORDS))),
        "_blank": lower == "",
    })
    e_pos = F.exp(F.col("_positive") * WORD_WEIGHT)
    e_neg = F.exp(F.col("_negative") * WORD_WEIGHT)
    e_neu = F.exp(F.lit(NEUTRAL_BIAS))
    total = e_pos + e_neg + e_neu
    best = F.greatest(e_pos, e_neg, e_neu)
    label = F.when(e_neu == best, "neutral").when(e_pos == best, "positive").otherwise("negative")
    return counted.withColumns({
        "sentiment_label": F.when(F.col("_blank"), F.lit("neutral")).otherwise(label),
        "sentiment_score": F.when(F.col("_blank"), F.lit(0.5)).otherwise(F.round(best / total, 4)),
    }).drop("_positive", "_negative", "_blank")


def score_sentiment(
    df: DataFrame,
    text_col: str,
    scorer: Callable[[pd.Series], pd.DataFrame] | None = None,
) -> DataFrame:
    """``df`` plus sentiment_label and sentiment_score for ``text_col``."""
    if scorer is None:
        return word_list_sentiment(df, text_col)

    staged = df.withColumn("_window", scoring_window(F.col(text_col)))
    schema = StructType(
        [*staged.schema.fields, StructField("sentiment_label", StringType()), StructField("sentiment_score", DoubleType())]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            labels = pd.Series("neutral", index=pdf.index)
            scores = pd.Series(0.5, index=pdf.index)
            mask = pdf["_window"].fillna("") != ""
            # Where a batch fails, its texts are scored one by one, so that only those that fail themselves stay neutral.
            waiting = [pdf.index[mask]] if mask.any() else []
            while waiting:
                rows = waiting.pop()
                try:
                    out = scorer(pdf.loc[rows, "_window"])
                    labels.loc[rows] = out["label"].str.lower().to_numpy()
                    scores.loc[rows] = out["score"].astype(float).round(4).to_numpy()
                except Exception as error:
                    if len(rows) > 1:
                        waiting += [rows[i:i + 1] for i in range(len(rows))]
                    else:
                        log.warning("a text counts as neutral, since scoring it failed: %s", error)
            pdf = pdf.assign(sentiment_label=labels, sentiment_score=scores)
            yield pdf

    return staged.mapInPandas(run, schema).drop("_window")


def chunked_sentiment(df: DataFrame, text_col: str, key_col: str, keep_cols: list[str], chunk: int = WINDOW_CHARS) -> DataFrame:
    """Sentiment of whole texts: every chunk of ``chunk`` characters scored, combined by confidence.

    The text is cut into an array of chunks (total size = the text), exploded so a very long document is
    spread over many rows, and folded back with one aggregate per document: the score is the
    score-weighted mean of chunk scores and the label the one with the largest summed score.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    n = F.ceil(F.length(text) / F.lit(chunk)).cast("int")
    pieces = F.when(n > 0, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0)))
    parts = df.select(key_col, *keep_cols, n.alias("chunks"), F.explode_outer(pieces).alias("_piece"))
    scored = word_list_sentiment(parts, "_piece").select(
        key_col, *keep_cols, "chunks", F.when(F.col("_piece").isNotNull(), F.col("sentiment_label")).alias("l"),
        F.when(F.col("_piece").isNotNull(), F.col("sentiment_score")).alias("s"))
    per_doc = scored.groupBy(key_col, *keep_cols, "chunks").agg(
        *[F.sum(F.when(F.col("l") == lab, F.col("s"))).alias(f"_sum_{lab}") for lab in LABELS],
        (F.sum(F.col("s") * F.col("s")) / F.sum("s")).alias("_w"),
    )
    sums = {lab: F.coalesce(F.col(f"_sum_{lab}"), F.lit(0.0)) for lab in LABELS}
    best = F.greatest(*sums.values())
    top = F.when(sums["neutral"] == best, "neutral").when(sums["positive"] == best, "positive").otherwise("negative")
    return per_doc.select(
        key_col, *keep_cols, F.col("chunks").cast("int").alias("chunks"),
        F.when(F.col("chunks") > 0, top).otherwise(F.lit("neutral")).alias("sentiment_label"),
        F.coalesce(F.round(F.col("_w"), 4), F.lit(0.5)).alias("sentiment_score"),
    )
