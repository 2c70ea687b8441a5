"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts with counts, up to ``DEPTH`` bytes deep. A byte costs what its longest known
context says; where the context has never been followed by that byte, an escape is paid and the next shorter context
is asked. The counts are frozen after training, so the cost of a byte depends on its context only and is looked up. The
language that gives a text the shortest code wins. Every text is read as if it came after blanks, whatever stands next
to it in the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.bytetext import blocks
from riskloom.llm.stages import written
from riskloom.sources.tables import read_table

DEPTH = 4
ENTRIES = 1 << 19
COUNTED_BYTES = 1 << 22
UNKNOWN = "und"
# Lower-cases A-Z; digits, signs and white space are all one blank.
FOLDED = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256)], np.uint8)
ASCII_LETTER = np.array([65 <= c <= 90 or 97 <= c <= 122 for c in range(256)])


def folded(data: np.ndarray) -> np.ndarray:
    """The bytes in lower case (A-Z and the accented Latin capitals), everything but letters as blanks."""
    out = FOLDED[data]
    if len(out) > 1:
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
        out[1:][capital] += 0x20
    return out


def byte_grams(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Each byte with the ``DEPTH`` bytes before it as one number, the byte itself lowest; before a text stand blanks."""
    sizes = np.diff(borders)
    at = np.arange(len(data)) + np.repeat(DEPTH * np.arange(1, len(sizes) + 1), sizes)
    padded = np.full(len(data) + DEPTH * len(sizes), 32, np.int64)
    padded[at] = folded(data)
    grams = padded.copy()
    for back in range(1, DEPTH + 1):
        grams[back:] |= padded[:-back] << 8 * back
    return grams[at]


def shortened(grams: np.ndarray, context: int) -> np.ndarray:
    """The grams with only ``context`` bytes before the last one."""
    return grams & ((1 << 8 * (context + 1)) - 1)


def rows_of(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted number among sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextModel:
    """Bits that each language pays for a byte after its context, and for leaving a context that never had that byte."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.bits: list[tuple[np.ndarray, np.ndarray]] = []
        self.escapes: list[tuple[np.ndarray, np.ndarray]] = []

    def learn(self, grams: np.ndarray, language: np.ndarray, n: np.ndarray) -> None:
        """Add the next longer contexts, from counts of grams by language."""
        known, place = np.unique(grams, return_inverse=True)
        counts = np.zeros((len(known), len(self.languages)))
        np.add.at(counts, (place, language), n)
        contexts, owner = np.unique(known >> 8, return_inverse=True)
        total, distinct = np.zeros((2, len(contexts), len(self.languages)))
        np.add.at(total, owner, counts)
        np.add.at(distinct, owner, counts > 0)
        both = np.maximum(total + distinct, 1)
        escape = np.where(total > 0, -np.log2(np.maximum(distinct, 1) / both), 0.0)
        shorter = self.price(shortened(known, len(self.bits) - 1), len(self.bits) - 1)
        bits = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / both[owner]), escape[owner] + shorter)
        self.bits.append((known, bits.astype(np.float32)))
        self.escapes.append((contexts, escape.astype(np.float32)))

    def price(self, grams: np.ndarray, context: int | None = None) -> np.ndarray:
        """Bits of each gram in each language, beginning with contexts of ``context`` bytes (the longest if None)."""
        context = len(self.bits) - 1 if context is None else context
        if context < 0:
            return np.full((len(grams), len(self.languages)), 8, np.float32)
        known, bits = self.bits[context]
        at, found = rows_of(known, grams)
        out = bits[at] if len(known) else np.empty((len(grams), len(self.languages)), np.float32)
        rest = grams[~found]
        if len(rest):
            contexts, escapes = self.escapes[context]
            above, met = rows_of(contexts, rest >> 8)
            paid = self.price(shortened(rest, context - 1), context - 1)
            paid[met] += escapes[above[met]]
            out[~found] = paid
        return out


def learn_contexts(known: DataFrame, entries: int = ENTRIES) -> ContextModel:
    """A model from all rows of ``text`` and ``lang``; null texts and languages are left out.

    Tasks count grams for each language and only the counts travel. ``entries`` bounds the model: of each depth, the
    languages keep their most frequent grams, an equal number each.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch.column("lang").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), language))
                for _, data, borders in blocks([own], block_bytes=COUNTED_BYTES):
                    grams, n = np.unique(byte_grams(data, borders), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(n)], names=["lang", "gram", "n"])

    spoken = known.select("lang", "text").where("lang is not null and text is not null")
    counted = spoken.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counted = written(counted, "language-grams")
    languages = [r.lang for r in counted.select("lang").distinct().orderBy("lang").collect()]
    short = F.expr("gram & (shiftleft(1L, 8 * (context + 1)) - 1)").alias("gram")
    every = counted.withColumn("context", F.explode(F.sequence(F.lit(0), F.lit(DEPTH)))).groupBy("lang", "context", short).agg(F.sum("n").alias("n"))
    frequent = Window.partitionBy("lang", "context").orderBy(F.desc("n"), "gram")
    kept = every.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= max(1, entries // max(1, len(languages))))
    number = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    found = kept.select(F.col("context").cast("byte"), number.cast("short").alias("language"), "gram", "n").toArrow()
    context, *columns = (c.to_numpy() for c in found.columns)
    model = ContextModel(languages)
    for depth in range(DEPTH + 1 if languages else 0):
        language, grams, n = (c[context == depth] for c in columns)
        model.learn(grams, language, n)
    return model


def identify(docs: DataFrame, model: ContextModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share of the chances, 0 to 1) of every row.

    A null text and one without any letter are ``und`` with score 0, as is every text where no language was
    learned. Only ``doc_id`` and ``text`` are read, and each row is judged alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the entries it was learned with

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for rows, data, borders in blocks(batches, block_bytes=1 << 18):
            lengths = np.zeros((rows.num_rows, max(1, len(known.languages))))
            full = np.flatnonzero(np.diff(borders))
            if known.languages and len(full):
                lengths[full] = np.add.reduceat(known.price(byte_grams(data, borders)), borders[full], axis=0, dtype=np.float64)
            chance = np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000))
            best, score = lengths.argmin(axis=1), chance.max(axis=1) / chance.sum(axis=1)
            letters = np.concatenate([[0], np.cumsum(ASCII_LETTER[data])])
            spoken = letters[borders[1:]] > letters[borders[:-1]]
            for i in np.flatnonzero(~spoken):
                spoken[i] = any(c.isalpha() for c in data[borders[i]:borders[i + 1]].tobytes().decode(errors="ignore"))
            spoken &= bool(known.languages)
            names = [known.languages[b] if s else UNKNOWN for b, s in zip(best, spoken)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(spoken, score, 0.0))],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_contexts(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
