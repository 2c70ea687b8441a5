"""Accuracy of a prediction and a score against known labels, computed as aggregates.

ROC-AUC uses the rank-sum form over a small table of (score, positives, negatives) rows: one row per
distinct score value. Callers pass a discrete score (a rule count, or a score rounded to 4 places, at most
10,001 values), so the running totals over that table are cheap whatever the number of rows scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rate(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_metrics(df: DataFrame, predicted: Column, actual: Column, digits: int = 4) -> DataFrame:
    """One row: tp, fp, fn, tn, precision, recall and F1 (0 when a denominator is 0)."""
    p = F.coalesce(predicted, F.lit(False))
    a = F.coalesce(actual, F.lit(False))
    cells = df.agg(
        F.count_if(p & a).alias("true_positives"),
        F.count_if(p & ~a).alias("false_positives"),
        F.count_if(~p & a).alias("false_negatives"),
        F.count_if(~p & ~a).alias("true_negatives"),
    )
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    precision = _rate(tp, tp + fp)
    recall = _rate(tp, tp + fn)
    f1 = _rate(F.lit(2.0) * precision * recall, precision + recall)
    return cells.select(
        "*",
        F.round(precision, digits).alias("precision"),
        F.round(recall, digits).alias("recall"),
        F.round(f1, digits).alias("f1_score"),
    )


def roc_auc(df: DataFrame, score: Column, actual: Column, digits: int = 4) -> DataFrame:
    """One row ``roc_auc``: P(score of a positive > score of a negative), ties half; null with one class.

    Rows are first reduced to one row per distinct score, and only that table is ordered for the running
    count of negatives. Callers pass scores with few distinct values (a 4-decimal score in [0, 1] has at
    most 10,001; a flag count a handful), so the ordered table stays small whatever the row count.
    """
    a = F.coalesce(actual, F.lit(False))
    by_score = df.groupBy(score.alias("s")).agg(
        F.count_if(a).alias("pos"), F.count_if(~a).alias("neg")
    )
    below = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    totals = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("credit"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    return totals.select(
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.round(F.col("credit") / (F.col("p") * F.col("n")), digits))
        .cast("double")
        .alias("roc_auc")
    )
