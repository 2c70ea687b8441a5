"""Global ranking, accuracy figures and the isolation forest, checked against brute-force versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from riskloom.config import ForestParams
from riskloom.operators import evaluation, iforest, ranking


def test_priority_rank_matches_plain_sort(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(3000), 2)  # many ties
    pdf = pd.DataFrame({"provider_id": [f"P{i:05d}" for i in range(3000)], "risk_score": scores})
    df = spark.createDataFrame(pdf).repartition(7)
    got = ranking.dense_priority_rank(df, "risk_score", "provider_id").toPandas()
    expected = pdf.sort_values(["risk_score", "provider_id"], ascending=[False, True]).reset_index(drop=True)
    expected["priority_rank"] = np.arange(1, len(pdf) + 1)
    merged = got.merge(expected, on="provider_id", suffixes=("", "_exp"))
    assert (merged["priority_rank"] == merged["priority_rank_exp"]).all()
    assert sorted(got["priority_rank"]) == list(range(1, 3001))


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    if not pos or not neg:
        return None
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return round(credit / (len(pos) * len(neg)), 4)


def test_roc_auc_matches_pairwise_count(spark):
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 7, 400).tolist()
    labels = (rng.random(400) < 0.3).tolist()
    df = spark.createDataFrame(list(zip(scores, labels)), "s int, y boolean")
    got = evaluation.roc_auc(df, F.col("s"), F.col("y")).collect()[0]["roc_auc"]
    assert got == _brute_auc(scores, labels)


def test_roc_auc_null_with_one_class(spark):
    df = spark.createDataFrame([(1, False), (2, False)], "s int, y boolean")
    assert evaluation.roc_auc(df, F.col("s"), F.col("y")).collect()[0]["roc_auc"] is None


def test_confusion_metrics_and_empty_denominators(spark):
    df = spark.createDataFrame([(True, True), (True, False), (False, True), (False, False), (False, False)], "p boolean, a boolean")
    r = evaluation.confusion_metrics(df, F.col("p"), F.col("a")).collect()[0]
    assert (r["true_positives"], r["false_positives"], r["false_negatives"], r["true_negatives"]) == (1, 1, 1, 2)
    assert (r["precision"], r["recall"], r["f1_score"]) == (0.5, 0.5, 0.5)
    none = evaluation.confusion_metrics(df, F.lit(False), F.col("a")).collect()[0]
    assert (none["precision"], none["recall"], none["f1_score"]) == (0.0, 0.0, 0.0)


def _planted(spark, n=2000, outliers=40, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    x[:outliers] += 6.0
    pdf = pd.DataFrame(x, columns=[f"f{i}" for i in range(4)])
    pdf.insert(0, "provider_id", [f"P{i:05d}" for i in range(n)])
    pdf["is_fraud"] = [i < outliers for i in range(n)]
    return spark.createDataFrame(pdf)


def test_forest_finds_planted_outliers(spark):
    df = _planted(spark)
    feats = ["f0", "f1", "f2", "f3"]
    scored = iforest.isolation_forest_scores(df, "provider_id", feats, ForestParams(n_trees=50))
    joined = scored.join(df.select("provider_id", "is_fraud"), "provider_id")
    auc = evaluation.roc_auc(joined, F.col("risk_score"), F.col("is_fraud")).collect()[0]["roc_auc"]
    assert auc > 0.95
    stats = scored.agg(F.min("risk_score"), F.max("risk_score")).collect()[0]
    assert stats[0] == 0.0 and stats[1] == 1.0


def test_forest_is_repeatable_and_partition_independent(spark):
    df = _planted(spark, n=600, outliers=10)
    feats = ["f0", "f1", "f2", "f3"]
    params = ForestParams(n_trees=20)
    a = iforest.isolation_forest_scores(df.repartition(3), "provider_id", feats, params).toPandas()
    b = iforest.isolation_forest_scores(df.repartition(9), "provider_id", feats, params).toPandas()
    m = a.merge(b, on="provider_id")
    assert np.allclose(m["anomaly_score_x"], m["anomaly_score_y"])


def test_tree_sampling_is_bounded(spark):
    df = _planted(spark, n=3000)
    sample = iforest.sample_for_trees(df, "provider_id", ForestParams(n_trees=10, sample_size=256))
    sizes = [r["count"] for r in sample.groupBy("tree").count().collect()]
    assert len(sizes) == 10 and all(s == 256 for s in sizes)


def test_path_length_matches_direct_walk():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(64, 3))
    nodes = iforest._grow_tree(x, np.random.default_rng(1), max_depth=6)
    arr = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "depth", "size"])
    tree = {
        "feature": arr["feature"].to_numpy(), "threshold": arr["threshold"].to_numpy(),
        "left": arr["left"].to_numpy(), "right": arr["right"].to_numpy(),
        "leaf_path": arr["depth"].to_numpy(float) + iforest.average_path_length(arr["size"].to_numpy(float)),
    }
    fast = iforest.path_lengths(x, tree)
    for i, row in enumerate(x):
        k = 0
        while tree["feature"][k] >= 0:
            k = tree["left"][k] if row[tree["feature"][k]] < tree["threshold"][k] else tree["right"][k]
        assert fast[i] == tree["leaf_path"][k]


def test_priority_rank_splits_one_huge_tie_across_tasks(spark):
    # Two thirds of the rows share one score: they must still be numbered in several partitions.
    n = 6000
    pdf = pd.DataFrame({
        "provider_id": [f"Q{i:05d}" for i in range(n)],
        "risk_score": [0.5 if i % 3 else round(i / n, 4) for i in range(n)],
    })
    df = spark.createDataFrame(pdf).repartition(5)
    placed_parts = []

    def keep(d):
        out = d.checkpoint(eager=True)
        placed_parts.append(out.where(F.col("risk_score") == 0.5).select("_part").distinct().count())
        return out

    # Small test data would otherwise be packed into one partition by adaptive coalescing.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ranking.dense_priority_rank(df, "risk_score", "provider_id", materialize=keep).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = pdf.sort_values(["risk_score", "provider_id"], ascending=[False, True]).reset_index(drop=True)
    expected["priority_rank"] = np.arange(1, n + 1)
    merged = got.merge(expected, on="provider_id", suffixes=("", "_exp"))
    assert len(merged) == n
    assert (merged["priority_rank"] == merged["priority_rank_exp"]).all()
    assert placed_parts and placed_parts[0] > 1
