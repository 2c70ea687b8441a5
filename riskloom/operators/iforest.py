"""Distributed isolation forest (Liu, Ting and Zhou, 2008) over provider profiles.

* Sampling: each row joins tree ``t`` when a hash of (id, t, seed) falls below about 4ψ/n, computed in a
  higher-order function, so only the chosen (row, tree) pairs are materialised — never n × trees rows.
  Within each tree the ψ rows with the smallest hash are kept. The draw depends only on the ids, not on
  partitioning or executor count, so a rerun or a retried task builds the same forest.
* Fitting: one ``applyInPandas`` task per tree grows a tree of at most 2ψ − 1 nodes with numpy.
* Scoring: the forest (bounded by trees × (2ψ − 1) nodes, independent of the data size) is shipped to
  every task of a ``mapInPandas`` that walks all trees for a whole Arrow batch at once.
"""

from __future__ import annotations

import sys

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from riskloom.config import ForestParams

# Functions of this module run in Python workers; ship them by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649015329
_HASH_MOD = 2_147_483_647

NODE_SCHEMA = StructType([
    StructField("tree", IntegerType()),
    StructField("node", IntegerType()),
    StructField("feature", IntegerType()),
    StructField("threshold", DoubleType()),
    StructField("left", IntegerType()),
    StructField("right", IntegerType()),
    StructField("depth", IntegerType()),
    StructField("size", LongType()),
])


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb
    return out


def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes as (node, feature, threshold, left, right, depth, size); leaves have feature -1."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, 0)]  # (row indices, depth, parent, side)
    while stack:
        rows, depth, parent, side = stack.pop()
        node_id = len(nodes)
        if parent >= 0:
            nodes[parent][3 + side] = node_id
        part = x[rows]
        lo = part.min(axis=0) if len(rows) else np.zeros(x.shape[1])
        hi = part.max(axis=0) if len(rows) else np.zeros(x.shape[1])
        splittable = np.flatnonzero(hi > lo)
        if depth >= max_depth or len(rows) <= 1 or splittable.size == 0:
            nodes.append([node_id, -1, 0.0, -1, -1, depth, len(rows)])
            continue
        f = int(rng.choice(splittable))
        thr = float(rng.uniform(lo[f], hi[f]))
        nodes.append([node_id, f, thr, -1, -1, depth, len(rows)])
        go_left = part[:, f] < thr
        stack.append((rows[~go_left], depth + 1, node_id, 1))
        stack.append((rows[go_left], depth + 1, node_id, 0))
    return [tuple(n) for n in nodes]


def sample_for_trees(df: DataFrame, id_col: str, params: ForestParams) -> DataFrame:
    """(tree, row) pairs: up to ψ rows per tree chosen by a seeded hash of the row id."""
    n = df.select(F.count(F.lit(1))).scalar()
    rate = F.least(F.lit(1.0), F.lit(4.0 * params.sample_size) / F.greatest(n, F.lit(1)))

    def u(t):
        return F.pmod(F.xxhash64(F.col(id_col), t, F.lit(params.seed)), F.lit(_HASH_MOD)) / F.lit(float(_HASH_MOD))

    trees = F.filter(F.sequence(F.lit(0), F.lit(params.n_trees - 1)), lambda t: u(t) < F.col("_rate"))
    exploded = (
        df.withColumn("_rate", rate)
        .select("*", F.explode(trees).alias("tree"))
        .withColumn("_u", u(F.col("tree")))
    )
    w = Window.partitionBy("tree").orderBy("_u", id_col)
    kept = exploded.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= params.sample_size)
    return kept.drop("_rn", "_u", "_rate")


def fit_forest(df: DataFrame, id_col: str, features: list[str], params: ForestParams = ForestParams()) -> dict:
    """Grow the forest on the executors and return it as numpy arrays (one entry per tree)."""
    sample = sample_for_trees(df.select(id_col, *features), id_col, params)
    seed = params.seed
    cap = params.sample_size
    feature_list = list(features)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[feature_list].to_numpy(dtype=float)
        psi = min(cap, len(x))
        max_depth = int(math.ceil(math.log2(max(psi, 2))))
        rng = np.random.default_rng([seed, tree])
        nodes = _grow_tree(x, rng, max_depth)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "depth", "size"])
        out.insert(0, "tree", tree)
        return out

    rows = sample.groupBy("tree").applyInPandas(build, NODE_SCHEMA).toPandas()
    forest = {}
    for tree, g in rows.groupby("tree"):
        g = g.sort_values("node")
        forest[int(tree)] = {
            "feature": g["feature"].to_numpy(np.int64),
            "threshold": g["threshold"].to_numpy(float),
            "left": g["left"].to_numpy(np.int64),
            "right": g["right"].to_numpy(np.int64),
            "leaf_path": (g["depth"].to_numpy(float) + average_path_length(g["size"].to_numpy(float))),
        }
    psi = int(rows.loc[rows["node"] == 0, "size"].max()) if len(rows) else 1
    return {"trees": forest, "psi": psi}


def path_lengths(x: np.ndarray, tree: dict) -> np.ndarray:
    """Path length of every row of ``x`` through one tree (vectorised walk)."""
    idx = np.zeros(len(x), dtype=np.int64)
    feature, threshold, left, right = tree["feature"], tree["threshold"], tree["left"], tree["right"]
    active = feature[idx] >= 0
    while active.any():
        cur = idx[active]
        f = feature[cur]
        go_left = x[np.flatnonzero(active), f] < threshold[cur]
        idx[active] = np.where(go_left, left[cur], right[cur])
        active = feature[idx] >= 0
    return tree["leaf_path"][idx]


def score_forest(df: DataFrame, id_col: str, features: list[str], forest: dict) -> DataFrame:
    """(id, anomaly_score) with anomaly_score = 2^(−mean path length / c(ψ)); higher is more anomalous."""
    trees = list(forest["trees"].values())
    norm = float(average_path_length(np.array([forest["psi"]], dtype=float))[0]) or 1.0
    feature_list = list(features)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[feature_list].to_numpy(dtype=float)
            depth = np.zeros(len(x))
            for t in trees:
                depth += path_lengths(x, t)
            mean = depth / max(len(trees), 1)
            yield pd.DataFrame({id_col: pdf[id_col], "anomaly_score": np.power(2.0, -mean / norm)})

    schema = StructType([df.schema[id_col], StructField("anomaly_score", DoubleType())])
    return df.select(id_col, *features).mapInPandas(score, schema)


def min_max_scale(df: DataFrame, col: str, out: str, digits: int = 4) -> DataFrame:
    """(x − min)/(max − min) over all rows, rounded; 0.0 when every value is equal."""
    lo = df.select(F.min(col)).scalar()
    hi = df.select(F.max(col)).scalar()
    scaled = F.when(hi > lo, (F.col(col) - lo) / (hi - lo)).otherwise(F.lit(0.0))
    return df.withColumn(out, F.round(scaled, digits))


def isolation_forest_scores(
    standardized: DataFrame, id_col: str, features: list[str], params: ForestParams = ForestParams()
) -> DataFrame:
    """(id, anomaly_score, risk_score, predicted_fraud) for every row."""
    forest = fit_forest(standardized, id_col, features, params)
    raw = score_forest(standardized, id_col, features, forest)
    scaled = min_max_scale(raw, "anomaly_score", "risk_score")
    return scaled.withColumn("predicted_fraud", F.col("risk_score") >= F.lit(1.0 - params.contamination))
