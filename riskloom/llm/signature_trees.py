"""Near duplicates by the Jaccard similarity of word shingles, joined with signature trees.

A signature tree holds a group of documents. A leaf is one document: a bitmap of its shingles and their number. A node
above has the OR of the bitmaps below it and the range of their sizes. Two trees are walked together: a pair of nodes
whose bitmaps share too few bits for any documents below them to be similar is left out with all that hangs under it.
What reaches the leaves is compared exactly.

Trees must not grow with the corpus, so documents first find out who can be similar to anybody at all. A document needs
three quarters of its shingles in others; most documents fail that. Of the rest, two similar ones share at least one of
the rarest shingles of each (the prefix rule), and documents tied together by those form a family. Small families are
joined in one task, many at a time. A large family is cut into blocks; each block meets the family's most central
documents first, and only those who stay outside the main component are compared with everybody.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import components
from riskloom.llm.shingles import shingle_sets
from riskloom.llm.stages import written
from riskloom.llm.text_runs import PART_BYTES, Batches, bucketed, commonness, levels, run_text, text_runs
from riskloom.sources.tables import read_table

GUESTS = 32


@dataclass(frozen=True)
class JaccardSettings:
    """Documents link when 100 x intersection >= ``percent`` x union of their ``width``-word shingles.

    ``block_shingles`` bounds the shingles that one task joins; it sets the size of the work and not the result.
    """

    percent: int = 75
    width: int = 5
    block_shingles: int = 1 << 20


class SignatureTree:
    """Bitmaps, greatest surplus of shingles over bits, and size ranges of nodes, from the leaves up."""

    FAN = 8

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, bits: int):
        maps, used = np.empty((len(sets), bits // 64), np.uint64), np.empty(len(sets), np.int64)
        leaf = np.zeros(bits, bool)
        for i, own in enumerate(sets):
            at = (own % np.uint64(bits)).astype(np.int64)
            leaf[at] = True
            maps[i], used[i] = np.packbits(leaf).view(np.uint64), leaf.sum()
            leaf[at] = False
        self.levels = [(maps, np.array([len(s) for s in sets]) - used, sizes, sizes)]
        while len(self.levels[-1][0]) > 1:
            maps, surplus, low, high = self.levels[-1]
            at = np.arange(0, len(maps), self.FAN)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.maximum.reduceat(surplus, at),
                                np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))

    def pairs(self, other: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of leaf pairs (one of each tree) that may be similar."""
        waiting = [(max(len(self.levels), len(other.levels)) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            depth, a, b = waiting.pop()
            mine, yours = self.levels[min(depth, len(self.levels) - 1)], other.levels[min(depth, len(other.levels) - 1)]
            keep = np.zeros(len(a), bool)
            for x in range(0, len(a), 1024):
                i, j = a[x:x + 1024], b[x:x + 1024]
                most = np.bitwise_count(mine[0][i] & yours[0][j]).sum(axis=1, dtype=np.int64) + np.minimum(mine[1][i], yours[1][j])
                low, high = mine[2][i] + yours[2][j], np.minimum(mine[3][i], yours[3][j])
                near = 100 * high >= percent * np.maximum(mine[2][i], yours[2][j])
                keep[x:x + 1024] = near & ((100 + percent) * np.minimum(most, high) >= percent * low)
            a, b = a[keep], b[keep]
            if not depth:
                yield a, b
                continue
            a, b = self._below(a, depth, len(self.levels)), other._below(b, depth, len(other.levels))
            wide = [(x, y) for x, y in zip(a, b)]
            left = np.concatenate([np.repeat(x, len(y)) for x, y in wide]) if wide else np.empty(0, np.int64)
            right = np.concatenate([np.tile(y, len(x)) for x, y in wide]) if wide else np.empty(0, np.int64)
            step = 1 << 14
            waiting += [(depth - 1, left[x:x + step], right[x:x + step]) for x in reversed(range(0, len(left), step))]

    def _below(self, nodes: np.ndarray, depth: int, height: int) -> list[np.ndarray]:
        """The children of each node; a tree that is lower than the other waits at its top."""
        if depth >= height:
            return [np.array([n]) for n in nodes]
        count = len(self.levels[depth - 1][0])
        return [np.arange(n * self.FAN, min(count, (n + 1) * self.FAN)) for n in nodes]


def similar(mine: tuple[np.ndarray, np.ndarray, list[np.ndarray]], yours: tuple[np.ndarray, np.ndarray, list[np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links between two groups of documents (ids, sizes, shingle sets): enough of them to connect all that are linked."""
    longest = max(len(s) for s in [*mine[2], *yours[2]])
    bits = 1 << min(16, max(9, (8 * longest).bit_length()))
    tree = SignatureTree(mine[2], mine[1], bits)
    other = tree if yours is mine else SignatureTree(yours[2], yours[1], bits)
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for left, right in tree.pairs(other, percent):
        for i, j in zip(left.tolist(), right.tolist()):
            a, b = int(mine[0][i]), int(yours[0][j])
            if a == b or yours is mine and i > j or top(a) == top(b):
                continue
            x, y = mine[2][i], yours[2][j]
            at = np.searchsorted(y, x)
            common = int((y[np.minimum(at, len(y) - 1)] == x).sum())
            if 100 * common >= percent * (int(mine[1][i]) + int(yours[1][j]) - common):
                parent[top(a)] = top(b)
                links.append((a, b))
    return links


def shingled(docs: DataFrame, doc_id: str, text: str, s: JaccardSettings) -> DataFrame:
    """One row per document: ``id``, ``n`` (shingles), and for those that can be similar to another ``set_id``,
    ``keys`` (their rarest shingles), ``shared`` (shingles that others have, sorted) and ``central`` (how common these are)."""
    runs = bucketed(text_runs(docs.select(doc_id, text), doc_id, text))
    parts = max(1, (runs.agg(F.sum("n_bytes")).first()[0] or 0) // PART_BYTES)

    def pieces(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sets = shingle_sets(data, borders, s.width)
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])

    def describe(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(batch.num_rows):
                sets = shingle_sets(*run_text(batch, i), s.width)
                found = levels(np.concatenate(sets), batch.column("answers")[i].as_py() or [], parts) if any(map(len, sets)) else np.empty(0, np.uint8)
                rows, at = [], 0
                for own in sets:
                    level = found[at:at + len(own)]
                    at += len(own)
                    common = level > 0
                    n, shared = len(own), int(common.sum())
                    if not n or 100 * shared < s.percent * n:
                        rows.append((n, None, None, None, None))
                        continue
                    own, level = own[common], level[common]
                    # A similar document has at least percent x n of these, so it has one of the rarest.
                    rarest = np.lexsort((own, level))[:shared + (-s.percent * n // 100) + 1]
                    rows.append((n, hashlib.blake2b(sets[len(rows)].tobytes(), digest_size=16).digest(), own[rarest].view(np.int64), own.tobytes(), float(level.mean())))
                n, name, keys, shared, central = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rows")[i].values.field(0).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(name, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(shared, pa.binary()), pa.array(central, pa.float64())],
                    names=["id", "n", "set_id", "keys", "shared", "central"])

    asked = runs.join(commonness(runs, pieces, parts).hint("shuffle_hash"), "run", "left").select("rows", "borders", "text", "answers")
    return written(asked.mapInArrow(describe, "id long, n long, set_id binary, keys array<long>, shared binary, central double"), "shingle-sets")


def _group(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shared").to_pylist()]
    return table.column("id").to_numpy(), table.column("n").to_numpy(), sets


def join_groups(rows: DataFrame, s: JaccardSettings) -> DataFrame:
    """Links ``a``, ``b`` within each ``task``: among the documents of a ``family``, or between its guests and the others."""
    def join(table: pa.Table) -> pa.Table:
        links = []
        table = table.sort_by([("family", "ascending"), ("guest", "ascending"), ("central", "descending"), ("id", "ascending")])
        family = table.column("family").to_numpy()
        cuts = [0, *(np.flatnonzero(family[1:] != family[:-1]) + 1).tolist(), len(family)]
        for a, b in zip(cuts, cuts[1:]):
            part = table.slice(a, b - a)
            own = _group(part.filter(pa.compute.invert(part.column("guest"))))
            guests = _group(part.filter(part.column("guest")))
            if len(guests[0]) and len(own[0]):
                links += similar(guests, own, s.percent)
            elif len(own[0]) > 1:
                links += similar(own, own, s.percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    chosen = rows.select("task", "family", "guest", "central", "id", "n", "shared")
    return chosen.groupBy("task").applyInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", settings: JaccardSettings = JaccardSettings()) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for every row of ``docs``.

    A text with fewer words than a shingle has is one shingle. A null or wordless text has none and links with nothing.
    Rows with equal texts are in one component, rows with one id too. A row without an id has no component.
    """
    s = settings
    sets = shingled(docs, doc_id, text, s)
    # Equal sets are one member from here on.
    equal = sets.where("set_id is not null and id is not null")
    names = equal.groupBy("set_id").agg(F.min("id").alias("member"))
    members = written(equal.join(names, (equal.set_id == names.set_id) & (equal.id == names.member)).select(
        "id", "n", "keys", "shared", "central").dropDuplicates(["id"]), "set-members")
    keys = members.select("id", F.explode("keys").alias("key"))
    first = keys.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("size")).where("size > 1").drop("size")
    families = components(keys.join(first, "key").select("a", F.col("id").alias("b"))).withColumnRenamed("component", "family")
    placed = written(members.drop("keys").join(families, "id"), "set-families")
    sizes = placed.groupBy("family").agg(F.sum(F.octet_length("shared") / 8).cast("long").alias("shingles"))
    placed = placed.join(sizes, "family").withColumn("blocks", F.ceil(F.col("shingles") / s.block_shingles).cast("int"))
    total = sizes.agg(F.sum("shingles")).first()[0] or 0
    tasks = max(1, 4 * total // s.block_shingles)
    small = placed.where("blocks = 1").withColumn("task", F.struct(F.pmod(F.xxhash64("family"), F.lit(tasks)).alias("family"), F.lit(0).alias("block")))
    links = join_groups(small.withColumn("guest", F.lit(False)), s)
    large = placed.where("blocks > 1")
    if not large.isEmpty():
        links = links.union(join_large(large, s))
    linked = components(written(links, "similar"))
    lowest = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    found = names.join(linked.join(lowest, "component").select(F.col("id").alias("member"), "component_id"), "member", "left")
    found = found.select("set_id", F.coalesce("component_id", "member").alias("component_id"))
    return sets.select("id", "n", "set_id").join(found, "set_id", "left").select(
        "id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def join_large(large: DataFrame, s: JaccardSettings) -> DataFrame:
    """Links within families that are too large for one task.

    The most central document of each block tells who is central in the family. Their links tie most of the family
    together; a link that is still missing has an end outside the main component.
    """
    task = lambda block: F.struct("family", block.cast("int").alias("block"))
    blocks = large.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    heads = blocks.groupBy("family", "block").agg(F.max(F.struct("central", "id")).alias("head"))
    heads = heads.groupBy("family").agg(F.slice(F.sort_array(F.collect_list("head"), asc=False), 1, GUESTS).alias("heads"))
    guests = large.join(heads.select(F.explode("heads.id").alias("id")), "id")
    every = lambda rows: rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meet = lambda own, others: own.withColumn("guest", F.lit(False)).unionByName(others.withColumn("guest", F.lit(True))).withColumn("task", task(F.col("block")))
    links = written(join_groups(meet(blocks, every(guests)), s), "similar-central")
    known = large.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    known = written(known, "similar-known")
    main = known.groupBy("family", "component").count().groupBy("family").agg(F.max(F.struct("count", "component")).alias("main"))
    outside = known.join(main, "family").where("component <> main.component").drop("main", "component")
    # Those outside meet every block, a bounded number of them in each task.
    volume = outside.groupBy("family").agg(F.ceil(F.sum(F.octet_length("shared") / 8) / s.block_shingles).cast("int").alias("groups"))
    outside = outside.join(volume, "family").withColumn("group", F.pmod(F.xxhash64(F.lit(1), "id"), F.col("groups")).cast("int"))
    own = blocks.join(volume, "family").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    both = own.withColumn("guest", F.lit(False)).unionByName(every(outside).withColumn("guest", F.lit(True)))
    return links.union(join_groups(both.withColumn("task", F.struct("family", "block", "group")), s))


def keep_one_of_each(docs: DataFrame, settings: JaccardSettings = JaccardSettings()) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest ``doc_id``.

    Of rows with one ``doc_id`` one stays. Rows without a ``doc_id`` are in no group; of those with equal texts one stays.
    """
    groups = near_duplicates(docs, settings=settings).where("component_id < id").select(F.col("id").alias("later_id")).distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    first = docs.join(groups, docs.doc_id == groups.later_id, "left_anti").withColumn("text of unnamed", unnamed)
    return first.dropDuplicates(["doc_id", "text of unnamed"]).drop("text of unnamed")


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")
