"""A supervised fraud model: logistic regression on provider measures, each provider scored without its own label."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
EVERYONE = -1


def scaled(measure: str) -> Column:
    """A measure on a logarithmic scale, with null as 0; sums and counts of providers span several powers of ten."""
    value = F.coalesce(F.col(measure).cast("double"), F.lit(0.0))
    return F.signum(value) * F.log1p(F.abs(value))


def probability(measures: list[str], weights: list[float], intercept: float) -> Column:
    """The model's probability as an expression."""
    terms = sum((F.col(m) * w for m, w in zip(measures, weights)), F.lit(intercept))
    return 1 / (1 + F.exp(-terms))


def cross_fitted_probability(providers: DataFrame, key: str, label: str, measures: list[str], folds: int = FOLDS, penalty: float = 0.01) -> DataFrame:
    """``providers`` with ``fraud_probability``; ``label`` is null where nothing is known.

    Providers are dealt into folds by their key. A labelled one is scored by the model that learned from the other folds,
    one without a label by the model that learned from all. Where a model has no label to learn from, the probability is 0.5.
    ``providers`` is read once for each model, so it should be a stored table.
    """
    fold = F.when(F.col(label).isNotNull(), F.pmod(F.xxhash64(key), F.lit(folds)).cast("int")).otherwise(EVERYONE)
    names = [f"scaled {m}" for m in measures]
    rows = providers.select("*", fold.alias("fold"), *[scaled(m).alias(n) for m, n in zip(measures, names)])
    known = VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("fold >= 0")).select(
        "fold", "features", F.col(label).cast("double").alias("target"))
    chance = F.lit(0.5)
    for left_out in [EVERYONE, *range(folds)]:
        taught = known.where(F.col("fold") != left_out)
        if not taught.isEmpty():
            model = LogisticRegression(labelCol="target", regParam=penalty, family="binomial").fit(taught)
            own = probability(names, [float(w) for w in model.coefficients], float(model.intercept))
            chance = F.when(F.col("fold") == left_out, own).otherwise(chance)
    return rows.select(*providers.columns, chance.alias("fraud_probability"))
