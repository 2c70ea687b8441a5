"""Hard negatives for contrastive training: vectors of another label that are almost as near to an anchor as its positives.

Only inner products above a limit matter, so most vectors can be ruled out by a few coordinates. Vectors are filed in
buckets of similar length. A bucket keeps, for every coordinate, its directions in the order of that coordinate. The
limit, the anchor's length and the bucket's greatest length give the least cosine that is still of interest. That bounds
each coordinate of a direction to a range around the anchor's own. The ranges of the anchor's largest coordinates, its
focus, are looked up in the sorted lists, and only vectors inside all of them, whose focus also brings them near enough,
are multiplied out. The limit rises with
the best vectors found so far. Buckets too short to reach it are never sent to the anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.stages import written

FOUND = "anchor_id long, place int, id long, score double"


@dataclass(frozen=True)
class NegativeSettings:
    """An anchor has ``positives``, each of them up to ``negatives`` with ``least`` to ``most`` per cent of its score.

    Components are compared as whole numbers, ``scale`` times their value rounded down. ``tier`` is the ratio of lengths
    within a bucket. ``block_rows`` bounds the vectors and the anchors of a task, and not the result.
    """

    positives: int = 5
    negatives: int = 5
    least: int = 80
    most: int = 100
    scale: int = 256
    focus: int = 4
    tier: float = 1.1
    block_rows: int = 8192


class LengthBucket:
    """Vectors of similar length with their directions sorted by every coordinate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.longest = float(norms.max())
        self.directions = np.asfortranarray(vectors / np.maximum(norms, 1e-300)[:, None])
        self.order = np.argsort(self.directions, axis=0).T.copy()
        self.values = np.take_along_axis(self.directions, self.order.T, axis=0).T.copy()

    def seeds(self, anchor: np.ndarray, count: int) -> np.ndarray:
        """Vectors that lie furthest along the anchor's largest coordinate."""
        main = int(np.argmax(np.abs(anchor)))
        return self.order[main][-count:] if anchor[main] > 0 else self.order[main][:count]

    def feasible(self, anchor: np.ndarray, length: float, score: float, focus: int) -> np.ndarray:
        """All vectors whose inner product with the anchor may reach ``score``, and some others."""
        reach = length * self.longest
        if score <= 0 or reach == 0:
            return np.arange(len(self.vectors) if score <= 0 else 0)
        cosine = score / reach - 1e-9
        if cosine > 1:
            return np.arange(0)
        widest, own = np.arccos(cosine), anchor / length
        chosen = np.argsort(-np.abs(own))[:focus]
        angle = np.arccos(np.clip(own[chosen], -1, 1))
        low, high = np.cos(np.minimum(np.pi, angle + widest)) - 1e-9, np.cos(np.maximum(0, angle - widest)) + 1e-9
        spans = [(np.searchsorted(self.values[f], a), np.searchsorted(self.values[f], b, side="right")) for f, a, b in zip(chosen, low, high)]
        first = int(np.argmin([b - a for a, b in spans]))
        rows = self.order[chosen[first]][slice(*spans[first])]
        for f, a, b in zip(chosen, low, high):
            own_values = self.directions[rows, f]
            rows = rows[(own_values >= a) & (own_values <= b)]
        # What the other coordinates can add is bounded by the lengths that the focus leaves to both directions.
        part = self.directions[np.ix_(rows, chosen)]
        rest = np.sqrt(max(0.0, 1 - (own[chosen] ** 2).sum()) * np.maximum(0, 1 - (part * part).sum(axis=1)))
        return rows[part @ own[chosen] + rest >= cosine - 1e-9]


def best_of_bucket(count: int, apart: bool, s: NegativeSettings):
    """For each anchor and each of its score ranges the ``count`` best vectors of one bucket block.

    Ranges are given as a hundred times the score. With ``apart``, vectors of the anchor's own label don't count.
    """
    def search(key: tuple, anchors: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(stored):
            bucket = LengthBucket(np.stack(stored["vector"].to_numpy()))
            ids, labels = stored["id"].to_numpy(), stored["label"].to_numpy()
            for number, label, vector, length, lows, highs in anchors[["id", "label", "vector", "norm", "lows", "highs"]].itertuples(index=False):
                best = [(np.empty(0), np.empty(0, np.int64))] * len(lows)
                limits = np.array(lows) / 100
                new = np.ones(len(ids), bool)
                for seeding in (True, False):
                    rows = bucket.seeds(vector, 16 * count) if seeding else bucket.feasible(vector, length, float(limits.min()), s.focus)
                    rows = rows[new[rows] & (ids[rows] != number)]
                    new[rows] = False
                    rows = rows[labels[rows] != label] if apart else rows
                    scores = bucket.vectors[rows] @ vector
                    for place, (low, high) in enumerate(zip(lows, highs)):
                        fits = (100 * scores >= low) & (100 * scores <= high)
                        all_scores = np.concatenate([best[place][0], scores[fits]])
                        all_ids = np.concatenate([best[place][1], ids[rows[fits]]])
                        top = np.lexsort([all_ids, -all_scores])[:count]
                        best[place] = all_scores[top], all_ids[top]
                        if len(top) == count:
                            limits[place] = max(limits[place], all_scores[top[-1]])
                found += [(number, place, i, score) for place, (scores, own) in enumerate(best) for i, score in zip(own, scores)]
        return pd.DataFrame(found, columns=["anchor_id", "place", "id", "score"])

    return search


def best_in_ranges(stored: DataFrame, anchors: DataFrame, keys: list[str], count: int, apart: bool, s: NegativeSettings) -> DataFrame:
    """The ``count`` best of ``stored`` for each anchor and range (``lows`` to ``highs``), with ``rank``; equal scores go to
    the smaller id. Both sides have ``keys`` in common. Every anchor meets every block of a bucket that may reach its range."""
    tier = F.when(F.col("norm") > 0, F.floor(F.log("norm") / F.log(F.lit(s.tier)))).otherwise(-10**6).cast("int")
    stored = stored.withColumn("tier", tier)
    blocks = F.ceil(F.count("*") / s.block_rows).cast("int")
    buckets = stored.groupBy(*keys, "tier").agg(blocks.alias("blocks"), F.max("norm").alias("longest"))
    groups = anchors.groupBy(*keys).agg(blocks.alias("groups"))
    share = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    filed = stored.join(buckets, [*keys, "tier"]).join(groups, keys).withColumn("block", share("blocks")).withColumn("group", every("groups"))
    near = F.array_min("lows") <= 100 * (F.col("norm") * F.col("longest") * (1 + 1e-9) + 1e-9)
    asked = anchors.join(groups, keys).join(buckets, keys).where(near).withColumn("group", share("groups")).withColumn("block", every("blocks"))
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])  # Grouping two tables together needs columns of their own.
    key = [*keys, "tier", "block", "group"]
    found = asked.groupBy(*key).cogroup(filed.groupBy(*key)).applyInPandas(best_of_bucket(count, apart, s), FOUND)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: str, settings: NegativeSettings = NegativeSettings(),
    vec_id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """For each anchor and positive the nearest vectors of other labels that are not nearer than the positive.

    ``is_anchor`` is a condition on ``id``. Gives ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Positives are the nearest other vectors of the anchor's label. Equal scores
    go to the smaller id. Rows without an id or a label take no part, nor do vectors that are null or hold null or
    non-finite numbers. Vectors with different numbers of components aren't compared. Of rows with one id the one with the
    smallest label and vector counts. Scores are exact up to 2**53 / 100.
    """
    s = settings
    chosen = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    usable = chosen.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    usable = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    whole = F.transform("vector", lambda v: F.floor(v * s.scale).cast("double"))
    usable = usable.withColumn("vector", whole).withColumn("size", F.size("vector")).withColumn(
        "norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)))
    usable = written(usable, "negative-vectors")
    anchors = usable.where(is_anchor)
    every = anchors.withColumn("lows", F.array(F.lit(float("-inf")))).withColumn("highs", F.array(F.lit(float("inf"))))
    positives = written(best_in_ranges(usable, every, ["size", "label"], s.positives, False, s), "negative-positives")
    wanted = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    bounds = lambda percent: F.transform("found", lambda p: p["score"] * percent)
    ranged = anchors.join(wanted, anchors.id == wanted.anchor_id).select(anchors["*"], bounds(s.least).alias("lows"), bounds(s.most).alias("highs"))
    negatives = best_in_ranges(usable, ranged, ["size"], s.negatives, True, s)
    positive = positives.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"))
    return negatives.join(positive, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score"))
