"""Mix sources to target weights with a low-discrepancy schedule over shuffled blocks of equal length.

Slot ``i`` of the mix takes the golden-ratio point ``i * phi mod 1`` and maps it through the cumulative target
weights to a source, so every stretch of the mix holds each source in nearly its share. The n-th slot of a source
takes the n-th block of its documents, which stand in a seeded random order; a source wanted more than once
starts over.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.bytetext import NOT_SPACE, blocks, word_spans
from riskloom.llm.stages import written
from riskloom.sources.tables import read_table

BLOCK_WORDS = 1024
BIN_DOCUMENTS = 1 << 12
STRETCH = 1 << 16
PHI = 0.6180339887498949
PHI_STRETCH = (PHI * STRETCH) % 1.0


def word_count(text: str) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``share`` of all words by weight, at most ``most`` times the source's own.

    What a full source can't take goes to the others by weight. Weights repeat over the sources in code-point
    order with the null source last. Only the table of sources (one row each) is gathered for this.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    fullness = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    weighed = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("n", F.row_number().over(order))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("n") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
    )
    before = fullness.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("wanted") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(
        fullness.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "n", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), F.col("most")).alias("target"))
    )


def running(df: DataFrame, key: str, bin_: str, order: list[str], value: Column) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over the earlier rows of its key.

    Rows are summed inside bins and bins inside the key, so a key with most of the rows spans many tasks.
    """
    df = df.withColumn("value", value)
    sums = df.groupBy(key, bin_).agg(F.sum("value").alias("bin_sum"))
    ahead = Window.partitionBy(key).orderBy(bin_).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col(key).alias("k"), F.col(bin_).alias("b"), F.coalesce(F.sum("bin_sum").over(ahead), F.lit(0)).alias("bin_start"))
    inside = Window.partitionBy(key, bin_).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("inside", F.coalesce(F.sum("value").over(inside), F.lit(0)))
        .join(starts, (F.col(key) == F.col("k")) & (F.col(bin_) == F.col("b")))
        .withColumn("before", F.col("bin_start") + F.col("inside"))
        .drop("k", "b", "bin_start", "inside", "value")
    )


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: ``slot``, source number ``n``, the source's words [``first``, ``stop``) and ``turn``.

    A source's slots are equally long and add up to its whole words of target. Words past the source's size are
    its next pass. A source too small to be met by a point gets one slot at the end.
    """
    spark = targets.sparkSession
    chosen = targets.where("target >= 1").orderBy("n").collect()
    if not chosen:
        return spark.createDataFrame([], "slot long, n int, first long, stop long, turn long")
    total, high, edges = sum(r.target for r in chosen), 0.0, []
    for r in chosen:
        edges.append((r.n, int(r.target), high, high := high + r.target / total))
    edges[-1] = (*edges[-1][:3], 2.0)
    kinds = [("n", pa.int32()), ("words", pa.int64()), ("low", pa.float64()), ("high", pa.float64())]
    shares = F.broadcast(spark.createDataFrame(pa.table([pa.array(x, kind) for x, (_, kind) in zip(zip(*edges), kinds)], names=[n for n, _ in kinds])))
    slots = max(1, -(-int(total) // block_words))
    point = (F.floor(F.col("id") / STRETCH) * PHI_STRETCH + F.col("id") % STRETCH * PHI) % 1.0
    drawn = (
        spark.range(slots).select(F.col("id").alias("slot"), F.floor(F.col("id") / STRETCH).alias("stretch"), point.alias("point"))
        .join(shares, (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
    )
    ranked = running(drawn, "n", "stretch", ["slot"], F.lit(1))
    counts = drawn.groupBy("n").agg(F.count("*").alias("slots"))
    missed = shares.join(counts, "n", "left_anti").select(
        (F.lit(slots) + F.col("n")).alias("slot"), "n", "words", F.lit(0).alias("before"), F.lit(1).alias("slots"))
    met = ranked.join(F.broadcast(counts), "n").select("slot", "n", "words", "before", "slots")
    edge = lambda k: F.floor(k * (F.col("words") / F.col("slots"))).cast("long")
    last = F.col("before") + 1 == F.col("slots")
    return met.union(missed).select(
        "slot", "n", edge(F.col("before")).alias("first"),
        F.when(last, F.col("words")).otherwise(edge(F.col("before") + 1)).alias("stop"),
        F.col("before").alias("turn"),
    )


def mix_plan(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
) -> DataFrame:
    """One row per document with the pieces of it that the mix takes.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns ``doc_id``, ``text_hash``, ``size`` (words),
    ``source_size``, ``target`` (words wanted from its source), ``taken`` (words taken, repeats counted) and
    ``pieces``: slot of the mix, first word and number of words, in the order of the mix. Documents without words,
    with a null text or from a null source are rows like any other; repeated rows are taken separately. The order
    of a source depends on ``seed`` and ``doc_id`` only, or the text where there is no id, so reruns agree.
    """
    order = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit(seed), "text")).otherwise(F.xxhash64(F.lit(seed), "doc_id"))
    sized = written(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count("text").alias("size"), order.alias("order")),
        "mix-sizes",
    )
    targets = written(source_targets(sized, weights, share, most), "mix-targets")
    bins = max(1, sized.count() // BIN_DOCUMENTS)
    placed = running(
        sized.join(F.broadcast(targets) if targets.count() <= STRETCH else targets, sized.source.eqNullSafe(targets.source))
        .select("doc_id", "text_hash", "n", "size", "order", "source_size", "target", F.pmod(F.shiftright("order", 20), F.lit(bins)).alias("bin")),
        "n", "bin", ["order", "doc_id", "size", "text_hash"], F.col("size"),
    )
    slots = schedule(targets, block_words).withColumnsRenamed({"n": "slot_n"})
    counts = slots.groupBy("slot_n").agg(F.max("turn").alias("last_turn"))
    turn = lambda word: F.greatest(F.lit(0), F.least(F.col("last_turn"), F.floor(word * (F.col("last_turn") + 1) / F.floor("target"))))
    passes = F.sequence(F.lit(0), F.lit(max(0, int(-(-most // 1)) - 1)))
    spans = (
        placed.join(F.broadcast(counts), F.col("n") == F.col("slot_n"), "left").drop("slot_n")
        .withColumn("pass", F.explode(passes))
        .withColumn("start", F.col("before") + F.col("pass") * F.col("source_size"))
        .withColumn("wanted", F.explode_outer(F.when(
            (F.col("size") > 0) & (F.col("start") < F.floor("target")),
            F.sequence(F.greatest(F.lit(0), turn(F.col("start")) - 1), F.least(F.col("last_turn"), turn(F.col("start") + F.col("size")) + 1)),
        )))
    )
    met = spans.join(slots, (F.col("n") == F.col("slot_n")) & (F.col("wanted") == F.col("turn")), "left")
    low, high = F.greatest("start", "first"), F.least(F.col("start") + F.col("size"), F.col("stop"))
    piece = F.when((high > low) & F.col("slot").isNotNull(), F.struct("slot", (low - F.col("start")).alias("first_word"), (high - low).alias("words")))
    return (
        met.withColumn("piece", piece)
        .groupBy("doc_id", "text_hash", "n", "before", "size", "source_size", "target")
        .agg(F.coalesce(F.sum("piece.words"), F.lit(0)).cast("long").alias("taken"), F.sort_array(F.collect_list("piece")).alias("pieces"))
        .drop("n", "before")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix_plan(read_table(spark, source_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def mixed_texts(docs: DataFrame, **settings: object) -> DataFrame:
    """The mix itself: ``slot``, ``doc_id``, ``source``, ``first_word``, ``words`` and the ``text`` of every piece taken.

    Ordered by ``slot`` and then ``doc_id`` the pieces are the training order. ``settings`` are those of ``mix_plan``.
    Text between two pieces stays with the earlier one, so the pieces of one pass add up to the whole text. Rows with
    the same ``doc_id`` and text are each cut like one of them.
    """
    pieces = mix_plan(docs, **settings).where(F.size("pieces") > 0).groupBy(
        F.col("doc_id").alias("taken_id"), F.col("text_hash").alias("taken_hash")).agg(F.first("pieces").alias("pieces"))
    chosen = docs.select("doc_id", "source", "text").join(
        pieces, F.col("doc_id").eqNullSafe(F.col("taken_id")) & (F.xxhash64("text") == F.col("taken_hash")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, borders in blocks([batch]):
                starts, _ = word_spans(data, borders, NOT_SPACE)
                first = np.searchsorted(starts, borders)
                taken = rows.column("pieces")
                slots = taken.flatten()
                owner = np.repeat(np.arange(rows.num_rows), np.diff(taken.offsets.to_numpy()))
                word, words = slots.field("first_word").to_numpy(), slots.field("words").to_numpy()
                # The first piece also has what stands before the first word.
                begin = np.where(word == 0, borders[owner], starts[first[owner] + word])
                last = first[owner] + word + words
                end = np.where(last >= first[owner + 1], borders[owner + 1], starts[np.minimum(last, len(starts) - 1)])
                raw = data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(begin.tolist(), end.tolist())]
                at = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [slots.field("slot"), rows.column("doc_id").take(at), rows.column("source").take(at), slots.field("first_word"),
                     slots.field("words"), pa.array(texts, pa.string())],
                    names=["slot", "doc_id", "source", "first_word", "words", "text"])

    kind = {f.name: f.dataType.simpleString() for f in docs.schema}
    return chosen.select("doc_id", "source", "text", "pieces").mapInArrow(
        cut, f"slot long, doc_id {kind['doc_id']}, source {kind['source']}, first_word long, words long, text string")
