"""Texts that say the same thing over and over: runs of words that repeat with a period, found with minimizers.

Inside a run of period q, every window of words looks like the one q words on, so both have their least gram (their
minimizer) at the same place. Each scale covers periods from ``low`` up to half as much again. Its grams are as long as
its longest period, so equal ones in a run lie exactly one period apart, and two neighbouring equal minimizers give the
run away. The pair is then extended word by word. Periods too short for windows are found by comparing every word with
the one q words on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bytetext import NOT_SPACE, blocks, mixed, span_hashes, word_spans

RUN = "struct<start:long,length:long,period:long>"
SHORT_PERIODS = 8


@dataclass(frozen=True)
class RunSettings:
    """A run has at least ``words`` words and ``repeats`` periods (3 or more, which the windows rely on)."""

    words: int = 24
    repeats: int = 3

    def least(self, period: np.ndarray | int) -> np.ndarray:
        return np.maximum(self.words, self.repeats * np.asarray(period))


def gram_codes(words: np.ndarray, width: int) -> np.ndarray:
    """A code for the ``width`` words that begin at each place, made of codes for ever longer grams."""
    join = lambda a, b: (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    codes, held = words, 1
    while 2 * held <= width:
        codes, held = join(codes[:-held], codes[held:]), 2 * held
    rest = width - held
    return mixed(join(codes[:len(codes) - rest], codes[rest:]) if rest else codes)


def window_best(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of every ``width`` neighbouring values."""
    if width == 1:
        return values
    n = len(values)
    padded = np.append(values, np.repeat(values[-1:], -n % width)).reshape(-1, width)
    ahead = best.accumulate(padded, axis=1).ravel()
    behind = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n - width + 1], ahead[width - 1:n])


def minimizers(codes: np.ndarray, width: int) -> np.ndarray:
    """Places whose code is the least of some window of ``width`` codes."""
    least = window_best(codes, width, np.minimum)
    edge = np.zeros(width - 1, codes.dtype)
    return np.flatnonzero(codes == window_best(np.concatenate([edge, least, edge]), width, np.maximum))


def equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of two arrays are equal."""
    most, at, step = min(len(a), len(b)), 0, 64
    while at < most:
        differ = np.flatnonzero(a[at:min(at + step, most)] != b[at:min(at + step, most)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return most


def short_runs(words: np.ndarray, docs: np.ndarray, period: int, s: RunSettings) -> list[tuple[int, int, int]]:
    """(start, end, period) of the stretches in which every word equals the one ``period`` words on."""
    same = np.flatnonzero((words[period:] == words[:-period]) & (docs[period:] == docs[:-period]))
    matches = int(s.least(period)) - period
    if len(same) < matches:
        return []
    cuts = np.flatnonzero((np.diff(same) != 1) | (docs[same[1:]] != docs[same[:-1]]))
    first, last = same[np.append(0, cuts + 1)], same[np.append(cuts, len(same) - 1)]
    long = last - first + 1 >= matches
    return [(a, b + period + 1, period) for a, b in zip(first[long].tolist(), last[long].tolist())]


def long_runs(words: np.ndarray, borders: np.ndarray, low: int, high: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of stretches with a period from ``low`` to below ``high``, two periods long or more."""
    width = high - 1
    if len(words) < 3 * low:
        return []
    codes = gram_codes(words, width)
    at = minimizers(codes, min(2 * low - width + 1, len(codes)))
    at = at[np.argsort(codes[at], kind="stable")]
    period = at[1:] - at[:-1]
    doc = np.searchsorted(borders, at, side="right")
    pair = np.flatnonzero((codes[at[1:]] == codes[at[:-1]]) & (doc[1:] == doc[:-1]) & (period >= low) & (period < high))
    found, known = [], {}
    for k in pair[np.argsort(at[pair], kind="stable")].tolist():
        i, q, to = int(at[k]), int(period[k]), int(borders[doc[k]])
        if i + q < known.get(q, 0):
            continue
        start = int(borders[doc[k] - 1])
        back = equal_ahead(words[start:i][::-1], words[start + q:i + q][::-1])
        end = i + q + equal_ahead(words[i:to - q], words[i + q:to])
        found.append((i - back, end, q))
        known[q] = end
    return found


def find_runs(words: np.ndarray, borders: np.ndarray, s: RunSettings = RunSettings()) -> np.ndarray:
    """Rows of start, length and smallest period of all runs of word codes, by start and period.

    ``borders`` are the n + 1 places where the n documents begin and end; no run crosses them. A run can't be extended
    to either side. Two runs may overlap.
    """
    sizes = np.diff(borders)
    found: list[tuple[int, int, int]] = []
    docs = np.repeat(np.arange(len(sizes)), sizes)
    for period in range(1, min(SHORT_PERIODS, len(words) - 1) + 1):
        found += short_runs(words, docs, period, s)
    low = SHORT_PERIODS + 1
    while len(sizes) and low * s.repeats <= sizes.max():
        high = low * 3 // 2
        fits = sizes >= s.least(low)
        own = np.concatenate([[0], np.cumsum(sizes[fits])])
        shift = borders[:-1][fits] - own[:-1]
        for start, end, period in long_runs(words[fits[docs]], own, low, high):
            moved = int(shift[np.searchsorted(own, start, side="right") - 1])
            found.append((start + moved, end + moved, period))
        low = high
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in found:
        if end - start >= s.least(period):
            smallest[start, end] = min(period, smallest.get((start, end), period))
    rows = sorted((start, period, end) for (start, end), period in smallest.items())
    return np.array([(start, end - start, period) for start, period, end in rows], np.int64).reshape(-1, 3)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each document with one blank between them, and the borders of the new texts."""
    last = np.searchsorted(borders, starts, side="right")
    more = np.append(last[1:] == last[:-1], False) if len(starts) else np.empty(0, bool)
    change = np.zeros(len(data) + 2, np.int8)
    change[starts] += 1
    change[ends + more] -= 1
    kept = np.cumsum(change[:len(data)], dtype=np.int8).astype(bool)
    text = data.copy()
    text[ends[more]] = 32
    return text[kept], np.concatenate([[0], np.cumsum(kept)])[borders]


def periodic_runs(docs: DataFrame, text: str = "text", settings: RunSettings = RunSettings()) -> DataFrame:
    """The ``runs`` of every text, and ``collapsed``, the text with the first period of each run only.

    ``row`` holds the other columns of ``docs``. Words are parted by ASCII white space and numbered from 0; in ``collapsed``
    one blank parts them. A word stays unless some run has it after its first period. Runs have their smallest period
    and come by start and period. A null or blank text has no runs and is collapsed to an empty one; rows with
    equal texts or ids are each judged alone. Texts are read whole, a long one in a block of its own.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, borders in blocks(batches):
            starts, ends = word_spans(data, borders, NOT_SPACE)
            cuts = np.searchsorted(starts, borders)
            runs = find_runs(span_hashes(data, starts, ends), cuts, settings)
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            stays = np.cumsum(change[:-1]) == 0
            kept, edges = joined_words(data, starts[stays], ends[stays], borders)
            of = np.searchsorted(runs[:, 0], cuts)
            number = runs[:, 0] - np.repeat(cuts[:-1], np.diff(of))
            listed = pa.StructArray.from_arrays([pa.array(x) for x in (number, runs[:, 1], runs[:, 2])], names=["start", "length", "period"])
            short = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(kept))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.ListArray.from_arrays(pa.array(of, pa.int32()), listed), short.cast(pa.string())],
                names=["row", "runs", "collapsed"])

    packed = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"))
    return packed.mapInArrow(search, f"row {packed.schema['row'].dataType.simpleString()}, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """One row per document: its number of runs, the run that repeats most often, and digests of runs and remaining text."""
    found = periodic_runs(docs.select("doc_id", "text"), settings=settings)
    # Lengths and periods are compared crosswise, so equal ratios tie exactly and the first run stays.
    top = F.reduce("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    line = lambda run: F.concat(F.array_join(F.array(run["start"], run["length"], run["period"]).cast("array<string>"), ","), F.lit("\n"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("top", F.when(F.size("runs") > 0, top)).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).cast("long").alias("exponent_milli"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
