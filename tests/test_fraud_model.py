"""The supervised fraud model: accuracy, and independence of a provider's own label."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from riskloom.operators.evaluation import roc_auc
from riskloom.operators.fraud_model import cross_fitted_probability
from riskloom.plans import claims_marts


def test_labelled_providers_are_told_apart(spark, data_dir):
    scored = claims_marts.provider_fraud_classifier(spark, f"{data_dir}/sf0.1").cache()
    assert scored.where("fraud_probability is null or fraud_probability not between 0 and 1").isEmpty()
    assert scored.where("is_labelled <> (is_fraud is not null)").isEmpty() and not scored.where("not is_labelled").isEmpty()
    known = scored.where("is_labelled")
    auc = roc_auc(known, F.round("fraud_probability", 4), F.col("is_fraud")).first()[0]
    assert known.count() < 1000 or auc >= 0.8, (known.count(), auc)


def test_own_label_does_not_change_the_own_probability(spark):
    rng = random.Random(2)
    rows = [(f"P{i}", rng.random() * 1000, rng.random(), None if i % 10 == 0 else rng.random() < 0.3) for i in range(200)]
    score = lambda rows: {r.p: r.fraud_probability for r in cross_fitted_probability(
        spark.createDataFrame(rows, "p string, a double, b double, y boolean"), "p", "y", ["a", "b"]).collect()}
    before = score(rows)
    after = score([(p, a, b, not y if p == "P7" else y) for p, a, b, y in rows])
    assert math.isclose(before["P7"], after["P7"], rel_tol=1e-9) and sum(not math.isclose(before[p], after[p], rel_tol=1e-9) for p in before) > 100
    assert set(score([(p, a, b, None) for p, a, b, _ in rows]).values()) == {0.5}
    assert all(0 <= x <= 1 for x in score([(p, a, b, False) for p, a, b, _ in rows]).values())
