"""Text quality by ordinal regression on graded ratings.

One weight vector over hashed text features gives each document a single score. Ordered thresholds cut that score
into grades: the chance of a grade up to ``k`` is ``sigmoid(threshold[k] - score)``. From it follow the expected
grade and the chance of at least a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bytetext import LOWER_TABLE, NOT_SPACE, blocks, mixed, span_hashes, word_spans
from riskloom.sources.tables import read_table


@dataclass(frozen=True)
class OrdinalSettings:
    """Training settings. ``sample_rows`` bounds the rated rows that one task learns from."""

    bits: int = 18
    sample_rows: int = 6000
    epochs: int = 6
    rate: float = 0.5
    decay: float = 1e-6


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights and the ordered thresholds between grades 0, 1, 2 and so on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Chance of reaching grade 1, 2 and so on, one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -35, 35)))


def style_features(data: np.ndarray, borders: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, feature, value) triples: words, word endings as written, and words said twice in a row.

    The values of a document have length 1 together, so long texts don't outweigh short ones.
    """
    n = len(borders) - 1
    starts, ends = word_spans(data, borders, NOT_SPACE)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    doc = np.searchsorted(borders, starts, side="right") - 1
    words = span_hashes(LOWER_TABLE[data], starts, ends)
    last, before = data[ends - 1].astype(np.uint64), data[np.maximum(ends - 2, starts)].astype(np.uint64)
    endings = mixed(last << np.uint64(8) | before | np.uint64(1 << 20))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    features = np.concatenate([words, endings, mixed(again.astype(np.uint64) + np.uint64(1 << 21))]) >> np.uint64(64 - bits)
    pairs, counts = np.unique(np.tile(doc, 3) << bits | features.astype(np.int64), return_counts=True)
    owner, values = pairs >> bits, np.sqrt(counts)
    norm = np.sqrt(np.bincount(owner, values**2, n))
    return owner, pairs & ((1 << bits) - 1), values / norm[owner]


def fit_ordinal(rows: list[tuple[np.ndarray, np.ndarray, int]], grades: int, settings: OrdinalSettings) -> OrdinalModel:
    """Maximise the likelihood of the cumulative-link model by stochastic gradient steps with adaptive rates."""
    weights, seen = np.zeros(1 << settings.bits), np.full(1 << settings.bits, 1e-2)
    rated = np.bincount([g for *_, g in rows], minlength=grades)
    below = np.clip(np.cumsum(rated)[:-1] / max(1, len(rows)), 0.01, 0.99)
    thresholds = np.log(below / (1 - below))
    for epoch in range(settings.epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, values, grade = rows[i]
            up_to = 1 / (1 + np.exp(-np.clip(thresholds - values @ weights[at], -35, 35)))
            high = up_to[grade] if grade < len(up_to) else 1.0
            low = up_to[grade - 1] if grade else 0.0
            slope = (high + low - 1) * values - settings.decay * weights[at]
            seen[at] += slope**2
            weights[at] += settings.rate * slope / np.sqrt(seen[at])
            chance, step = max(high - low, 1e-6), 0.02 / (1 + epoch)
            if grade < len(up_to):
                thresholds[grade] += step * high * (1 - high) / chance
            if grade:
                thresholds[grade - 1] -= step * low * (1 - low) / chance
            thresholds = np.maximum.accumulate(thresholds)
    return OrdinalModel(weights, thresholds)


def learn_quality(rated: DataFrame, settings: OrdinalSettings = OrdinalSettings()) -> OrdinalModel:
    """The model of ``grade`` (0, 1, 2 ...) given ``text``, from at most ``sample_rows`` rows, the first by ``order``.

    Rows without a grade are left out. Where all rows have grade 0, or there are none, every text gets grade 0.
    """
    bits = settings.bits

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, borders in blocks(batches):
            owner, feature, value = style_features(data, borders, bits)
            cuts = pa.array(np.searchsorted(owner, np.arange(rows.num_rows + 1)).astype(np.int32))
            columns = [rows.column("order"), rows.column("grade"),
                       pa.ListArray.from_arrays(cuts, pa.array(feature.astype(np.int32))), pa.ListArray.from_arrays(cuts, pa.array(value))]
            yield pa.RecordBatch.from_arrays(columns, names=["order", "grade", "features", "values"])

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("order", kind="stable")
        grades = int(sample["grade"].max()) + 1
        model = fit_ordinal(list(zip(sample["features"], sample["values"], sample["grade"])), grades, settings)
        at = np.flatnonzero(model.weights)
        return pd.DataFrame({"number": [*at, *range(-len(model.thresholds), 0)], "value": [*model.weights[at], *model.thresholds]})

    sample = rated.select("order", "text", F.col("grade").cast("int").alias("grade")).where("grade >= 0")
    sample = sample.orderBy("order").limit(settings.sample_rows).repartition(8, "order")
    rows = sample.mapInArrow(features, "order long, grade int, features array<int>, values array<double>")
    learned = rows.groupBy(F.lit(1).alias("all")).applyInPandas(fit, "number long, value double").collect()
    weights = np.zeros(1 << bits)
    for r in learned:
        if r.number >= 0:
            weights[r.number] = r.value
    return OrdinalModel(weights, np.array([r.value for r in sorted(learned, key=lambda r: r.number) if r.number < 0]))


def rate_quality(docs: DataFrame, model: OrdinalModel, settings: OrdinalSettings = OrdinalSettings()) -> DataFrame:
    """``docs`` with ``rating``: ``expected_grade`` and ``top_chance``, the chance of the best grade.

    A null or wordless text has expected grade and chance 0. All columns of ``docs`` pass through in ``row``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2**bits weights
    bits = settings.bits

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for rows, data, borders in blocks(batches):
            owner, feature, value = style_features(data, borders, bits)
            chances = known.at_least(np.bincount(owner, value * known.weights[feature], rows.num_rows))
            chances[np.bincount(owner, minlength=rows.num_rows) == 0] = 0
            top = chances[:, -1] if chances.shape[1] else np.zeros(rows.num_rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("text"), pa.array(chances.sum(axis=1)), pa.array(top)],
                names=["row", "text", "expected_grade", "top_chance"])

    packed = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), "text")
    return packed.mapInArrow(rate, packed.select("*").schema.add("expected_grade", "double").add("top_chance", "double"))


def rated_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = OrdinalSettings.sample_rows) -> DataFrame:
    """Texts with their grade, for at most ``sample_rows`` rows of ``labels``, the first in a random ``order``.

    The sample is drawn from the labels, so no text is moved for it.
    """
    grades = labels.select("doc_id", F.col("quality").alias("grade")).where("grade is not null").dropDuplicates(["doc_id"])
    sample = grades.withColumn("order", F.xxhash64("doc_id")).orderBy("order").limit(sample_rows)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def keep_good(docs: DataFrame, labelled: DataFrame, labels: DataFrame, least_chance: float = 0.3) -> DataFrame:
    """``docs`` without those whose chance of the best grade is under ``least_chance``; columns stay as they are.

    The model learns from the texts of ``labelled`` and their grades in ``labels``. Without any grade nothing is rejected.
    """
    model = learn_quality(rated_documents(labelled, labels))
    if not len(model.thresholds):
        return docs
    rated = rate_quality(docs, model).where(F.col("top_chance") >= least_chance)
    return rated.select([F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected quality grade of every document and its chance of the best grade."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = learn_quality(rated_documents(docs, read_table(spark, source_dir, "labels")))
    return rate_quality(docs, model).select(F.col("row.doc_id").alias("doc_id"), "expected_grade", "top_chance")
