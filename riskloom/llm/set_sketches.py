"""Near duplicates by SetSketch registers of word shingles.

A register holds how small the least of a document's hashed shingles is, on an exponential scale with ends cut off.
Registers of a union are the greater ones of its parts, and two documents agree in a register about as often as their
shingle sets overlap. The method has three steps, each on fewer documents than the one before:

1. Bands of registers are keys. Documents that share a key form a bucket.
2. Within a bucket, all registers of two documents together tell how similar they are most likely. Documents that may
   be similar enough form a family.
3. Within a family, documents are compared by their full shingle sets.

Steps 2 and 3 look for connected groups, not for all pairs: whoever is connected already isn't compared again. A group
too large for one task is cut into blocks. Each block meets the most central documents first, which connect most of a
large group, and then only those who stay outside its main component meet everybody.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bytetext import blocks
from riskloom.llm.components import components
from riskloom.llm.shingles import shingle_sets
from riskloom.llm.stages import written
from riskloom.sources.tables import read_table

HEADS = 32


@dataclass(frozen=True)
class SketchSettings:
    """Documents link when 100 x intersection >= ``percent`` x union of their ``width``-word shingles.

    ``bands`` keys of ``band`` registers each: two documents with 85 % in common miss each other in all of 32 bands of 6
    once in four million times. ``base`` and ``rate`` set the scale of the registers. Registers rule a pair out only where its
    likelihood at ``percent`` is below that of the best estimate by a factor of e to the ``doubt``. ``block`` bounds the
    registers or shingles that one side of a task holds, and not the result.
    """

    percent: int = 85
    width: int = 5
    bands: int = 32
    band: int = 6
    base: float = 1.001
    rate: float = 20.0
    doubt: float = 16.0
    block: int = 1 << 20

    @property
    def registers(self) -> int:
        return self.bands * self.band


def set_registers(sets: list[np.ndarray], s: SketchSettings) -> np.ndarray:
    """A row of registers for each of the non-empty ``sets`` of hashes."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    turns = np.random.default_rng(7).integers(1, 2**63, (2, s.registers), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.stack([np.minimum.reduceat((flat ^ flip) * turn, starts) for flip, turn in turns.T], axis=1)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / s.rate
    return np.clip(np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(s.base)), 0, 65535).astype(np.uint16)


def merged(*registers: np.ndarray) -> np.ndarray:
    """Registers of the union of the sets that ``registers`` describe."""
    return np.maximum.reduce(registers)


def likely_similarity(above: np.ndarray, below: np.ndarray, n: float, others: np.ndarray, registers: int) -> np.ndarray:
    """The most likely Jaccard similarity of a set of ``n`` and each of ``others``, given how many registers of the
    first are ``above`` and ``below`` those of the other."""
    u, v = n / (n + others), others / (n + others)
    equal = registers - above - below
    x, y = u * u * (equal + below), v * v * (equal + above)
    return (x + y - np.sqrt((x - y) ** 2 + 4.0 * above * below * u * u * v * v)) / (2 * registers * u * v)


def may_link(mine: np.ndarray, n: int, yours: np.ndarray, others: np.ndarray, s: SketchSettings) -> np.ndarray:
    """For each row of registers ``yours`` (sets of size ``others``) whether its set can be similar enough to mine."""
    above, below = (mine > yours).sum(axis=1), (mine < yours).sum(axis=1)
    best, least = likely_similarity(above, below, n, others, s.registers), s.percent / 100
    u, v = n / (n + others), others / (n + others)

    def log_likelihood(j: np.ndarray | float) -> np.ndarray:
        safe = lambda x: np.log(np.maximum(x, 1e-12))
        return above * safe(u - v * j) + below * safe(v - u * j) + (s.registers - above - below) * safe(j)

    return (best >= least) | (log_likelihood(best) - log_likelihood(least) <= s.doubt)


def sketched(docs: DataFrame, s: SketchSettings) -> DataFrame:
    """``id``, ``n`` (shingles), ``name`` (equal for equal sets) and ``registers`` of every row of ``id`` and ``text``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, borders in blocks(batches):
            sets = shingle_sets(data, borders, s.width)
            full = [x for x in sets if len(x)]
            found = iter(set_registers(full, s) if full else [])
            yield pa.RecordBatch.from_arrays([
                rows.column("id"), pa.array([len(x) for x in sets], pa.int64()),
                pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                pa.array([next(found).tobytes() if len(x) else None for x in sets], pa.binary())], names=["id", "n", "name", "registers"])

    return docs.select("id", "text").mapInArrow(sketch, "id long, n long, name binary, registers binary")


def full_sets(docs: DataFrame, s: SketchSettings) -> DataFrame:
    """``id`` and ``shingles`` of every row of ``id`` and ``text`` that has words."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, borders in blocks(batches):
            sets = pa.array([x.tobytes() or None for x in shingle_sets(data, borders, s.width)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column("id"), sets], names=["id", "shingles"]).filter(sets.is_valid())

    return docs.select("id", "text").mapInArrow(read, "id long, shingles binary")


def connect(own: pa.Table, guests: pa.Table, s: SketchSettings) -> list[tuple[int, int]]:
    """Links between ``guests`` and ``own`` documents: enough of them to connect all that are linked.

    Tables with ``shingles`` are compared by these, others by their registers.
    """
    column = lambda table, name: table.column(name).to_numpy()
    registers = lambda table: np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(len(table), -1)
    group, code = np.unique(np.concatenate([column(own, "component"), column(guests, "component")]), return_inverse=True)
    mine, theirs = code[:len(own)], code[len(own):]
    root = np.arange(len(group))
    ids, sizes, marks = column(own, "id"), column(own, "n"), registers(own)
    exact = "shingles" in own.column_names
    if exact:
        sets = [np.frombuffer(x, np.uint64) for x in [*own.column("shingles").to_pylist(), *guests.column("shingles").to_pylist()]]
        places = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum([len(x) for x in sets[:-1]]))
        inside = np.zeros(max(int(p.max()) for p in places) + 1, bool)
    links = []
    for i, (guest, n, marked) in enumerate(zip(column(guests, "id").tolist(), column(guests, "n").tolist(), registers(guests))):
        near = (root[mine] != root[theirs[i]]) & (100 * np.minimum(sizes, n) >= s.percent * np.maximum(sizes, n))
        at = np.flatnonzero(near)
        if len(at):
            at = at[may_link(marked, n, marks[at], sizes[at], s)]
        if len(at) and exact:
            inside[places[len(own) + i]] = True
            starts = np.cumsum([0, *(len(places[j]) for j in at[:-1])])
            common = np.add.reduceat(inside[np.concatenate([places[j] for j in at])], starts, dtype=np.int64)
            inside[places[len(own) + i]] = False
            at = at[100 * common >= s.percent * (sizes[at] + n - common)]
        if len(at):
            joined, first = np.unique(root[mine[at]], return_index=True)
            links += [(guest, int(ids[j])) for j in at[first]]
            root[np.isin(root, joined)] = root[theirs[i]]
    return links


def connect_tasks(rows: DataFrame, s: SketchSettings) -> DataFrame:
    """Links ``a``, ``b`` within each ``part``: among its documents, or between its guests and the others."""
    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("guest", "ascending"), ("central", "descending"), ("id", "ascending")])
        part = table.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        links = []
        for a, b in zip(cuts, cuts[1:]):
            group = table.slice(a, b - a)
            own, guests = group.filter(pc.invert(group.column("guest"))), group.filter(group.column("guest"))
            if len(own) and (len(guests) or len(own) > 1):
                links += connect(own, guests if len(guests) else own, s)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return rows.groupBy("task").applyInArrow(join, "a long, b long")


def connected(rows: DataFrame, s: SketchSettings) -> DataFrame:
    """Links that connect the similar documents of each ``part``, compared by ``shingles`` where there are any.

    ``rows`` has ``part``, ``id``, ``n``, ``central`` and ``registers``. Small parts share a task.
    """
    weight = F.col("n") if "shingles" in rows.columns else F.lit(s.registers)
    sizes = rows.groupBy("part").agg(F.sum(weight).alias("weight")).withColumn("blocks", F.ceil(F.col("weight") / s.block).cast("int"))
    placed = written(rows.join(sizes, "part").withColumn("component", F.col("id")).withColumn("guest", F.lit(False)), "sketch-parts")
    small, large = placed.where("blocks = 1"), placed.where("blocks > 1")
    total = small.agg(F.sum(weight)).first()[0] or 0
    links = connect_tasks(small.withColumn("task", F.pmod(F.xxhash64("part"), F.lit(1 + 4 * total // s.block))), s)
    return links if large.isEmpty() else links.unionByName(connected_large(large, s, weight))


def connected_large(large: DataFrame, s: SketchSettings, weight: F.Column) -> DataFrame:
    """The links of parts with several ``blocks``."""
    placed = large.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = lambda rows: rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meet = lambda own, guests, *key: connect_tasks(
        own.unionByName(guests.withColumn("guest", F.lit(True))).withColumn("task", F.xxhash64("part", *key)).withColumn("part", F.col("task")), s)
    heads = placed.groupBy("part", "block").agg(F.max(F.struct("central", "id")).alias("head")).groupBy("part").agg(
        F.slice(F.sort_array(F.collect_list("head"), asc=False), 1, HEADS).alias("heads"))
    central = large.join(heads.select("part", F.explode("heads.id").alias("id")), ["part", "id"])
    links = written(meet(placed, every(central), "block"), "sketch-central")
    found = components(links).withColumnRenamed("component", "joined")
    known = placed.join(found, "id", "left").withColumn("component", F.coalesce("joined", "component")).drop("joined")
    known = written(known, "sketch-known")
    main = known.groupBy("part", "component").count().groupBy("part").agg(F.max_by("component", "count").alias("main"))
    outside = known.join(main, "part").where("component <> main").drop("main")
    volume = outside.groupBy("part").agg(F.ceil(F.sum(weight) / s.block).cast("int").alias("groups"))
    own = known.join(volume, "part").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    guests = every(outside.join(volume, "part").withColumn("group", F.pmod(F.xxhash64(F.lit(1), "id"), F.col("groups")).cast("int")))
    return links.unionByName(meet(own, guests.select(own.columns), "block", "group"))


def sketch_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", settings: SketchSettings = SketchSettings()) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept`` for every row of ``docs``.

    One document of each component is kept, the one with the smallest id. A text with fewer words than a shingle has
    is one shingle. A null or wordless text has none and links with nothing. Rows with equal texts are in one component,
    and so are texts that share an id. A row without an id has no component and is kept.
    """
    s = settings
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = written(sketched(texts, s), "set-sketches")
    named = rows.where("n > 0 and id is not null")
    # Equal sets are one member from here on.
    members = written(named.groupBy("name").agg(
        F.min("id").alias("member"), F.any_value("n").alias("n"), F.any_value("registers").alias("registers")), "sketch-members")
    width = 2 * s.band
    keys = members.select(F.col("member").alias("id"), F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.substring("registers", 1 + k * width, width)) for k in range(s.bands)])).alias("part"))
    buckets = keys.groupBy("part").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("content")).where("size > 1")
    # Buckets with the same documents are one; how many documents one meets in all buckets tells how central it is.
    alike = buckets.groupBy("content", "size").agg(F.min("part").alias("part"), F.count("*").alias("times"))
    shared = written(keys.join(alike.select("part", (F.col("times") * F.log2("size")).alias("weight")), "part"), "sketch-buckets")
    central = shared.groupBy("id").agg(F.sum("weight").alias("central"))
    described = written(members.select(F.col("member").alias("id"), "n", "registers").join(central, "id"), "sketch-described")
    likely = connected(shared.select("part", "id").join(described, "id"), s)
    families = components(written(likely, "sketch-likely")).withColumnRenamed("component", "part")
    sets = full_sets(texts.join(families.select("id"), "id", "left_semi"), s)
    close = described.join(families, "id").join(sets, "id").where(F.octet_length("shingles") == 8 * F.col("n"))
    links = written(connected(close, s), "sketch-links")
    names = members.select("name", "member")
    # Only where one id has several texts is it both a copy of one member and a member itself.
    several = named.join(names, "name").where("id <> member").select(F.col("id").alias("a"), F.col("member").alias("b"))
    linked = components(links.unionByName(several.join(members.select(F.col("member").alias("a")), "a", "left_semi")))
    lowest = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    found = names.join(linked.join(lowest, "component").select(F.col("id").alias("member"), "component_id"), "member", "left")
    found = found.select("name", F.coalesce("component_id", "member").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return rows.select("id", "n", "name").join(found, "name", "left").select(
        "id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def sketch_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one that stays."""
    return sketch_duplicates(read_table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")
