"""Nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of sign flips and fast Hadamard transforms) turns each unit vector; its
bucket is the signed axis it then lies closest to. Several rotations give several tables. A query looks into the
buckets of its closest axes in every table, and what it finds there is ranked by the exact inner product.

Buckets go by direction only. A vector much longer than most can have a large inner product at a wide angle, where
no bucket leads to it, so the longest eighth of a table with uneven norms is compared with every query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.stages import written
from riskloom.sources.tables import read_table


EVERY = -1


@dataclass(frozen=True)
class HashTables:
    """``tables`` rotations; a query opens ``probes`` of the 2 x dimension buckets in each.

    Vectors longer than the share ``hashed`` of all are compared with every query.
    """

    tables: int = 8
    probes: int = 16
    hashed: float = 0.875
    block_rows: int = 4096
    seed: int = 11


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def closest_axes(vectors: np.ndarray, table: int, count: int, seed: int) -> np.ndarray:
    """The ``count`` signed axes closest to each rotated vector, best first; axis i has numbers 2i and 2i + 1."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), width))
    x[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        x = hadamard(x * flips)
    both = np.stack([x, -x], axis=2).reshape(len(x), -1)
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def hashed(vectors: DataFrame, probes: int | None, settings: HashTables) -> DataFrame:
    """Rows of ``id``, ``vector`` and its ``size`` once for each bucket: ``tab``, ``bucket``. Without ``probes``, all buckets."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = [rows for _, rows in batch.groupby("size")]
            for part in (rows.iloc[i:i + settings.block_rows] for rows in alike for i in range(0, len(rows), settings.block_rows)):
                x = np.stack(part["vector"].to_numpy()).astype(np.float64)
                norm = np.sqrt((x * x).sum(axis=1, keepdims=True))
                axes = [closest_axes(x / norm, t, probes, settings.seed) for t in range(settings.tables)]
                yield part.assign(axes=list(np.stack(axes, axis=1).reshape(len(part), -1)))

    coded = vectors.select("id", "vector", "size").mapInPandas(assign, "id long, vector array<double>, size int, axes array<int>")
    width = F.size("axes") / settings.tables
    return coded.select("id", "vector", "size", F.posexplode("axes").alias("at", "bucket"), width.alias("width")).select(
        "id", "vector", "size", F.floor(F.col("at") / F.col("width")).cast("int").alias("tab"), "bucket")


def unhashed(vectors: DataFrame) -> DataFrame:
    """Rows of ``id``, ``vector`` and ``size`` in the one bucket that every query opens."""
    return vectors.select("id", "vector", "size", F.lit(EVERY).alias("tab"), F.lit(0).alias("bucket"))


def best_in_block(k: int, rows: int):
    """The ``k`` best stored vectors of one bucket block for each query that looks into it."""
    def rank(key: tuple, queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(queries) and len(stored):
            ids, matrix = stored["id"].to_numpy(), np.stack(stored["vector"].to_numpy())
            for start in range(0, len(queries), 256):
                own = queries.iloc[start:start + 256]
                points = np.stack(own["vector"].to_numpy())
                rough = points @ matrix.T
                rough[own["id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
                least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(own), -np.inf)
                q, s = np.nonzero((rough >= least[:, None] - 1e-9) & (rough > -np.inf))
                # Summed the same way wherever the pair meets, so that equal vectors tie exactly.
                score = (points[q] * matrix[s]).sum(axis=1)
                order = np.lexsort([ids[s], -score, q])
                q, s, score = q[order], s[order], score[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                top = place < k
                found.append(pd.DataFrame({"query_id": own["id"].to_numpy()[q[top]], "vec_id": ids[s[top]], "score": score[top]}))
        best = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best.assign(near=key[0] != EVERY)

    return rank


def search(stored: DataFrame, queries: DataFrame, k: int, probes: int | None, settings: HashTables) -> DataFrame:
    """The ``k`` nearest of what each query finds, with ``rank``. Full buckets are searched in blocks by many tasks.

    ``near`` counts what the query's own buckets gave, up to ``k`` or more.
    """
    base = hashed(stored.where("not long"), 1, settings).unionByName(unhashed(stored.where("long")))
    blocks = written(
        base.groupBy("tab", "bucket", "size").agg(F.ceil(F.count("*") / settings.block_rows).cast("int").alias("blocks")), "ann-buckets")
    filed = base.join(F.broadcast(blocks), ["tab", "bucket", "size"])  # tables x 2 x dimension rows for each size at most
    filed = filed.select("id", "vector", "tab", "bucket", "size", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    asked = hashed(queries, probes, settings).unionByName(unhashed(queries)).join(F.broadcast(blocks), ["tab", "bucket", "size"])
    asked = asked.select("id", "vector", "tab", "bucket", "size", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    key = ["tab", "bucket", "size", "block"]
    found = asked.groupBy(*key).cogroup(filed.groupBy(*key)).applyInPandas(
        best_in_block(k, settings.block_rows), "query_id long, vec_id long, score double, near boolean")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), F.max("near").alias("near"))
        .withColumn("near", F.count_if("near").over(Window.partitionBy("query_id")))
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score", "near")
    )


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 20, settings: HashTables = HashTables(),
    vec_id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product): up to ``k`` rows for each query.

    ``is_query`` is a condition on ``id``. Every usable row is indexed; a query isn't its own neighbour, and equal
    scores go to the smaller id. Rows without an id, and vectors that are null, zero, or hold null or non-finite numbers
    take no part. Vectors with different numbers of components aren't compared. Queries that find fewer than ``k`` rows in their
    buckets look into all, so small tables are searched whole.
    """
    usable = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    usable = usable.select("id", "vector", F.size("vector").alias("size"), norm.alias("norm"))
    limits = written(usable.groupBy("size").agg(F.percentile_approx("norm", settings.hashed).alias("limit")), "ann-norms")
    usable = usable.join(F.broadcast(limits), "size").withColumn("long", F.col("norm") > F.col("limit") * 1.001)
    queries = usable.where(is_query)
    found = written(search(usable, queries, k, settings.probes, settings), "ann-found")
    complete = found.where((F.col("rank") == k) & (F.col("near") >= k)).select(F.col("query_id").alias("id"))
    short = written(queries.join(complete, "id", "left_anti"), "ann-short")
    if short.isEmpty():
        return found.drop("near")
    rest = search(usable, short, k, None, settings)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(rest).drop("near")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), "id % 20 = 0")
