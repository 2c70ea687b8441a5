"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Every coordinate has its own learning rate, and the L1 term keeps most weights at exactly zero. What is left is a
short list of weights, bounded by the hash space, that every task can hold while it reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bytetext import LOWER_TABLE, blocks, mixed, span_hashes, word_table, word_spans
from riskloom.sources.tables import read_table

# A word is a run of letters and digits; every byte beyond ASCII counts as a letter.
WORD_BYTES = word_table(bytes(c for c in range(128) if not chr(c).isalnum()))


@dataclass(frozen=True)
class FtrlSettings:
    """Training settings. ``sample_rows`` bounds the labelled rows that one task learns from."""

    bits: int = 20
    sample_rows: int = 6000
    epochs: int = 8
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 12.0
    l2: float = 0.01
    toxic_weight: float = 5.0  # labelled toxic rows are rare, and missing one costs more


def gram_features(data: np.ndarray, borders: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs and pairs that skip one word, with the document each belongs to, in order."""
    data = LOWER_TABLE[data]
    starts, ends = word_spans(data, borders, WORD_BYTES)
    words = span_hashes(data, starts, ends)
    doc = np.searchsorted(borders, starts, side="right") - 1
    hashes, owners = [words], [doc]
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = doc[gap:] == doc[:-gap]
        hashes.append(mixed(words[:-gap] * np.uint64(factor) + words[gap:])[same])
        owners.append(doc[gap:][same])
    return (np.concatenate(hashes) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(owners)


def train(rows: Iterator[tuple[np.ndarray, int]], settings: FtrlSettings) -> tuple[np.ndarray, float]:
    """Weights and bias after ``epochs`` passes over (feature numbers, label) rows."""
    rows = list(rows)
    z, n = np.zeros((1 << settings.bits) + 1), np.zeros((1 << settings.bits) + 1)
    bias = 1 << settings.bits

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for epoch in range(settings.epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            features, label = rows[i]
            at = np.append(features, bias)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * (settings.toxic_weight if label else 1.0)
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / settings.alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    learned = weights(slice(None))
    return learned[:-1], float(learned[-1])


def learn_toxicity(labelled: DataFrame, settings: FtrlSettings = FtrlSettings()) -> list[tuple[int, float]]:
    """Non-zero weights (feature number, weight) from rows of ``order``, ``text`` and ``toxic`` (0 or 1).

    The bias has the number after the last feature. Rows with a null label are left out, a null text is an empty
    one. Without rows of both labels there is nothing to tell apart and only the bias is learned. At most
    ``sample_rows`` rows are used, the first by ``order``, a hash the caller gives.
    """
    bits = settings.bits

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, borders in blocks(batches):
            index, owner = gram_features(data, borders, bits)
            pairs = np.unique(owner << bits | index)
            cuts = np.searchsorted(pairs, np.arange(rows.num_rows + 1) << bits).astype(np.int32)
            values = pa.array((pairs & ((1 << bits) - 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column("order"), rows.column("toxic"), pa.ListArray.from_arrays(pa.array(cuts), values)],
                names=["order", "toxic", "features"],
            )

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("order", kind="stable")
        weights, bias = train(zip(sample["features"], sample["toxic"]), settings)
        at = np.flatnonzero(weights)
        return pd.DataFrame({"feature": [*at, len(weights)], "weight": [*weights[at], bias]})

    sample = labelled.select("order", "text", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null")
    sample = sample.orderBy("order").limit(settings.sample_rows).repartition(8, "order")
    rows = sample.mapInArrow(features, "order long, toxic int, features array<int>").groupBy(F.lit(1).alias("all"))
    return [(r.feature, r.weight) for r in rows.applyInPandas(fit, "feature long, weight double").collect()]


def toxicity(docs: DataFrame, weights: list[tuple[int, float]], settings: FtrlSettings = FtrlSettings()) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts get the score of a text without words.

    Each distinct gram of a text counts once, wherever it stands in the text. Only ``doc_id`` and ``text`` are
    read, and repeated rows are scored alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)  # at most 2**bits weights
    bits = settings.bits

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((1 << bits) + 1)
        for feature, weight in model.value:
            table[feature] = weight
        for rows, data, borders in blocks(batches):
            index, owner = gram_features(data, borders, bits)
            telling = table[index] != 0
            pairs = np.unique(owner[telling] << bits | index[telling])
            total = np.bincount(pairs >> bits, table[pairs & ((1 << bits) - 1)], rows.num_rows) + table[-1]
            chance = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(chance)], names=["doc_id", "score"])

    schema = docs.select("doc_id").schema.add("score", "double")
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def _fold(folds: int) -> F.Column:
    """A fixed part of the documents by their number, for holding rows out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic").where("toxic is not null")
    # The bounded sample is drawn from the labels, so no text is moved for it.
    sample = labels.where(_fold(5) != 0).dropDuplicates(["doc_id"]).withColumn("order", F.xxhash64("doc_id"))
    sample = sample.orderBy("order").limit(FtrlSettings().sample_rows)
    weights = learn_toxicity(docs.join(F.broadcast(sample), "doc_id"))
    return toxicity(docs, weights).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
