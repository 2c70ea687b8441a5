"""Remove passages that earlier documents already hold, by a distributed merge sort of suffixes.

A passage counts from ``match`` bytes on. Sorting the suffix at every byte would move many times the input, so only
suffixes at anchors are sorted: each stretch of ``match`` bytes picks the place in it whose next ``anchor`` bytes hash
lowest, and equal stretches pick the same place. Four steps follow.

1. Documents are packed into runs of text, written once and bucketed, so that later joins by run don't move them.
2. Runs exchange short hashes of their anchors and learn which of them other documents have too.
3. Each run sorts the suffixes at those anchors and sends them front-coded: only what differs from the suffix before.
   A loser tree merges the sorted runs. It knows how long a beginning each suffix shares with the last one taken and
   compares only what lies behind. Suffixes that share enough, before and behind the anchor, are repeats.
4. Runs cut what an earlier document has.

Equal suffixes of one run travel once, for the smallest document number. An anchor that very many documents have goes out
as one suffix for each stretch, so that its different surroundings spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bytetext import mixed
from riskloom.llm.text_runs import (
    PART_BYTES, RUN_BYTES, Batches, bucketed, by_part, commonness, equal_cuts, level_of, levels, run_text, text_runs,
)
from riskloom.sources.tables import read_table

BLOCK = 1 << 16  # hash tables of a block stay in the processor's cache
PLACE_BITS = 20


@dataclass(frozen=True)
class SuffixSettings:
    """``match``: bytes from which a passage counts. ``anchor``: bytes that place an anchor, a multiple of 8.

    The others set the size of the work and not the result: bytes of text in a run and behind one merge task, and the
    number of documents from which an anchor is split up.
    """

    match: int = 50
    anchor: int = 24
    run_bytes: int = RUN_BYTES
    merge_bytes: int = 1 << 24
    hot_documents: int = 20_000

    @property
    def reach(self) -> int:
        """How far before an anchor a stretch can begin."""
        return self.match - self.anchor


@dataclass
class Anchors:
    """Anchors of a run in text order; the stretches of an anchor begin at ``first`` to ``last``."""

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    code: np.ndarray


def _codes(padded: np.ndarray, count: int, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each of the first ``count`` places."""
    words = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    out = np.zeros(count, np.uint64)
    for i in range(0, size, 8):
        out += words[i:i + count]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def find_anchors(data: np.ndarray, borders: np.ndarray, s: SuffixSettings) -> Anchors:
    """The anchors of every stretch of ``match`` bytes that lies within one document."""
    parts: list[tuple[np.ndarray, ...]] = []
    for start in range(0, len(data) - s.match + 1, BLOCK):
        text = data[start:start + BLOCK + s.match - 1]
        count = len(text) - s.anchor + 1
        code = _codes(np.concatenate([text, np.zeros(8, np.uint8)]), count, s.anchor)
        lowest = code >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(count, dtype=np.uint64)
        width, size = s.reach + 1, 1
        while size < width:
            step = min(size, width - size)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            size += step
        inside = np.ones(len(lowest), bool)
        for border in borders[slice(*np.searchsorted(borders, [start + 1, start + len(text)]))].tolist():
            inside[max(0, border - start - s.match + 1):border - start] = False
        begin = np.flatnonzero(inside)
        at = (lowest[begin] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        begin += start
        if len(at):
            new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            parts.append((at[new] + start, begin[new], begin[np.append(new[1:], len(at)) - 1], code[at[new]]))
    if not parts:
        empty = np.empty(0, np.int64)
        return Anchors(empty, empty, empty, np.empty(0, np.uint64))
    return Anchors(*(np.concatenate(x) for x in zip(*parts)))


def front_coded(keys: np.ndarray) -> tuple[np.ndarray, bytes]:
    """For sorted rows of bytes: how many first bytes each shares with the row before, and the rest of all."""
    shared = np.zeros(len(keys), np.uint8)
    if len(keys) > 1:
        differ = keys[1:] != keys[:-1]
        shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), keys.shape[1])
    return shared, keys[np.arange(keys.shape[1])[None, :] >= shared[:, None]].tobytes()


def unfolded(shared: list[int], rest: bytes, width: int) -> list[bytes]:
    """The rows that ``front_coded`` was given."""
    keys, key, at = [], b"", 0
    for length in shared:
        end = at + width - length
        key = key[:length] + rest[at:end]
        keys.append(key)
        at = end
    return keys


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of (keys, shared length with the key before) with a loser tree.

    Returns the run that each next key comes from, and the length it shares with the key before it in the merged order.
    Every waiting key has the length it shares with the last key taken. The longer one comes first; only where two are
    equal are bytes compared, and those from that length on.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    key: list[bytes | None] = [r[0][0] if r[0] else None for r in runs] + [None] * (leaves - len(runs))
    known = [0 if k is not None else -1 for k in key]
    place = [0] * leaves
    losers = [0] * leaves

    def first(a: int, b: int) -> tuple[int, int]:
        """The run whose key comes first, then the other, whose known length is brought up to date."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        at = known[a]
        if at < 0:
            return a, b
        x, y = key[a][at:], key[b][at:]
        if x == y:
            known[b] = at + len(x)
            return a, b
        differ = int.from_bytes(x) ^ int.from_bytes(y)
        shared = at + len(x) - (differ.bit_length() + 7) // 8
        if x < y:
            known[b] = shared
            return a, b
        known[a] = shared
        return b, a

    winners = [*[0] * leaves, *range(leaves)]
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = first(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if leaves > 1 else 0
    order, lengths = [], []
    while known[best] >= 0:
        order.append(best)
        lengths.append(known[best])
        keys, shared = runs[best]
        place[best] += 1
        if place[best] < len(keys):
            key[best], known[best] = keys[place[best]], shared[place[best]]
        else:
            key[best], known[best] = None, -1
        node = best + leaves >> 1
        while node:
            other = losers[node]
            if known[other] > known[best]:
                losers[node], best = best, other
            elif known[other] == known[best]:
                best, losers[node] = first(best, other)
            node >>= 1
    return order, lengths


def held_earlier(keys: np.ndarray, shared: np.ndarray, ids: np.ndarray, s: SuffixSettings) -> tuple[np.ndarray, np.ndarray]:
    """For each merged suffix the least and greatest distance before its anchor of a stretch that a smaller id has too.

    ``keys`` hold ``match`` bytes from the anchor on, the bytes before it backwards, and the least and greatest distance
    that belong to the anchor. Suffixes without such a stretch get a least distance of 255.
    """
    low, high = keys[:, -2], keys[:, -1]
    nearest, furthest = np.full(len(keys), 255, np.uint8), np.zeros(len(keys), np.uint8)
    if not len(keys):
        return nearest, furthest
    # Anchors whose suffixes are all alike need no look at single distances.
    cuts = equal_cuts(np.cumsum(shared < s.anchor))
    size = np.diff(cuts)
    unlike = shared < keys.shape[1]
    unlike[cuts[:-1]] = False
    alike = np.repeat(~np.logical_or.reduceat(unlike, cuts[:-1]), size)
    later = alike & (np.repeat(np.minimum.reduceat(ids, cuts[:-1]), size) < ids)
    nearest[later], furthest[later] = low[later], high[later]
    mixed_groups = np.flatnonzero(~alike)
    if len(mixed_groups):
        # Between two suffixes that stay lies the least of the lengths shared on the way.
        shared = np.minimum.reduceat(shared[:mixed_groups[-1] + 1], np.append(0, mixed_groups[:-1] + 1))
        nearest[mixed_groups], furthest[mixed_groups] = _by_distance(keys[mixed_groups], shared, ids[mixed_groups], s)
    return nearest, furthest


def _by_distance(keys: np.ndarray, shared: np.ndarray, ids: np.ndarray, s: SuffixSettings) -> tuple[np.ndarray, np.ndarray]:
    low, high = keys[:, -2], keys[:, -1]
    nearest, furthest = np.full(len(keys), 255, np.uint8), np.zeros(len(keys), np.uint8)
    before = np.zeros(len(keys), np.int64)
    for distance in range(s.reach + 1):
        if distance:
            before = np.unique(before << 8 | keys[:, s.match + distance - 1], return_inverse=True)[1]
        at = np.flatnonzero((low <= distance) & (distance <= high))
        if not len(at):
            continue
        behind = np.cumsum(shared < s.match - distance)
        group = behind[at] * len(keys) + before[at]
        order = np.argsort(group, kind="stable")
        cuts = equal_cuts(group[order])
        least = np.repeat(np.minimum.reduceat(ids[at][order], cuts[:-1]), np.diff(cuts))
        found = at[order][least < ids[at][order]]
        nearest[found] = np.minimum(nearest[found], distance)
        furthest[found] = distance
    return nearest, furthest


def suffix_records(data: np.ndarray, a: Anchors, s: SuffixSettings) -> np.ndarray:
    """The sort key of each anchor; bytes that no stretch of the anchor covers are 0."""
    padded = np.concatenate([np.zeros(s.reach, np.uint8), data, np.zeros(s.match, np.uint8)])
    low, high = a.at - a.last, a.at - a.first
    keys = np.empty((len(a.at), s.match + s.reach + 2), np.uint8)
    keys[:, :s.match] = np.lib.stride_tricks.sliding_window_view(padded, s.match)[a.at + s.reach]
    keys[:, :s.match][np.arange(s.match)[None, :] >= (s.match - low)[:, None]] = 0
    keys[:, s.match:-2] = np.lib.stride_tricks.sliding_window_view(padded, s.reach)[a.at][:, ::-1]
    keys[:, s.match:-2][np.arange(s.reach)[None, :] >= high[:, None]] = 0
    keys[:, -2], keys[:, -1] = low, high
    return keys


def sorted_suffixes(s: SuffixSettings, asked: int, parts: int) -> Callable[[Batches], Batches]:
    """Rows of ``part``, ``run`` and front-coded suffixes, and what the run itself can tell of its repeats: ``first``, ``extra``."""
    def chosen(a: Anchors, answers: list[dict]) -> Anchors:
        level = levels(a.code, answers, asked)
        hot = level >= level_of(s.hot_documents)
        once = (level > 0) & ~hot
        size = a.last[hot] - a.first[hot] + 1
        each = np.repeat(a.first[hot], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return Anchors(*(np.concatenate(x) for x in (
            (a.at[once], each), (a.first[once], each), (a.last[once], each), (a.code[once], np.zeros(len(each), np.uint64)))))

    def send(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(batch.num_rows):
                data, borders = run_text(batch, i)
                a = chosen(find_anchors(data, borders, s), batch.column("answers")[i].as_py())
                if not len(a.at):
                    continue
                whole = a.code == 0
                if whole.any():
                    a.code[whole] = _codes(np.concatenate([data, np.zeros(16, np.uint8)]), len(data) - s.match + 1, 48)[a.at[whole]]
                ids = batch.column("ids")[i].values.to_numpy()[np.searchsorted(borders, a.at, side="right") - 1]
                keys = suffix_records(data, a, s)
                part = (mixed(a.code) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(ids, kind="stable")
                order = order[np.argsort(keys[order].view(f"V{keys.shape[1]}").ravel(), kind="stable")]
                order = order[np.argsort(part[order], kind="stable")]
                keys, part, ids, first, last = keys[order], part[order], ids[order], a.first[order], a.last[order]
                new = np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1) | (part[1:] != part[:-1])])
                least = ids[np.flatnonzero(new)][np.cumsum(new) - 1]
                own = ids == least
                rows = [(int(part[0]), b"", b"", b"", b"", first[~own].astype(np.uint32).tobytes(), (last - first)[~own].astype(np.uint8).tobytes())]
                keys, part, ids, first = keys[own], part[own], ids[own], first[own]
                cuts = equal_cuts(part)
                for x, y in zip(cuts, cuts[1:]):
                    shared, rest = front_coded(keys[x:y])
                    rows.append((int(part[x]), shared.tobytes(), rest, ids[x:y].tobytes(), first[x:y].astype(np.uint32).tobytes(), b"", b""))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int32()), pa.array([batch.column("run")[i].as_py()] * len(rows)),
                     *(pa.array(c, pa.binary()) for c in columns[1:])],
                    names=["part", "run", "shared", "rest", "ids", "begin", "first", "extra"])

    return send


def merged_repeats(s: SuffixSettings) -> Callable[[pa.Table], pa.Table]:
    """Merge the sorted suffixes of one part; returns for each run where repeated stretches begin and how many follow."""
    width = s.match + s.reach + 2

    def merge(table: pa.Table) -> pa.Table:
        runs = []
        for row in table.select(["shared", "rest"]).to_pylist():
            shared = list(row["shared"])
            runs.append((unfolded(shared, row["rest"], width), shared))
        sources, shared = merge_runs(runs)
        given = np.frombuffer(b"".join(k for keys, _ in runs for k in keys), np.uint8).reshape(-1, width)
        # The next key of a run is the next of its rows, so a stable sort by run tells where each key went.
        to_row = np.argsort(np.array(sources), kind="stable")
        order = np.empty(len(to_row), np.int64)
        order[to_row] = np.arange(len(to_row))
        ids = np.frombuffer(b"".join(table.column("ids").to_pylist()), np.int64)[order]
        nearest, furthest = (x[to_row].astype(np.int64) for x in held_earlier(given[order], np.array(shared), ids, s))
        first = np.frombuffer(b"".join(table.column("begin").to_pylist()), np.uint32)
        high = given[:, -1].astype(np.int64)
        start, extra, found = first + high - furthest, furthest - nearest, nearest < 255
        ends = np.cumsum([len(r[0]) for r in runs])

        def with_known(name: str, values: np.ndarray, kind: type) -> pa.Array:
            own = zip(table.column(name).to_pylist(), np.split(values, ends[:-1]), np.split(found, ends[:-1]))
            return pa.array([known + v[f].astype(kind).tobytes() for known, v, f in own], pa.binary())

        return pa.table({"run": table.column("run"), "first": with_known("first", start, np.uint32), "extra": with_known("extra", extra, np.uint8)})

    return merge


def without_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Every document without the bytes of passages that also begin in a document with a smaller ``doc_id``.

    Returns ``row`` (all other columns of ``docs``), ``text``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs of
    bytes) and ``kept_sha256`` of the bytes that are left. All is judged on the texts as given. In ``text`` a character
    that was cut in two goes as a whole. Null texts stay null and count as empty; shorter texts than ``match`` stay as
    they are. Rows with one number don't remove anything from each other; rows without a number come last.
    """
    s = settings
    runs = bucketed(text_runs(docs, doc_id, text, s.run_bytes))
    total = runs.agg(F.sum("n_bytes")).first()[0] or 0
    asked, parts = max(1, total // PART_BYTES), max(1, total // s.merge_bytes)

    def anchors(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = find_anchors(data, borders, s)
        return found.code, np.searchsorted(borders, found.at, side="right")

    known = commonness(runs, anchors, asked)
    sent = runs.join(known.hint("shuffle_hash"), "run").select("run", "ids", "borders", "text", "answers").mapInArrow(
        sorted_suffixes(s, asked, parts),
        "part int, run long, shared binary, rest binary, ids binary, begin binary, first binary, extra binary")
    cuts = by_part(sent, parts, merged_repeats(s), "run long, first binary, extra binary")
    cuts = cuts.groupBy("run").agg(F.collect_list(F.struct("first", "extra")).alias("cuts"))

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(batch.num_rows):
                data, borders = run_text(batch, i)
                found = batch.column("cuts")[i].as_py() or []
                first = np.frombuffer(b"".join(x["first"] for x in found), np.uint32).astype(np.int64)
                extra = np.frombuffer(b"".join(x["extra"] for x in found), np.uint8)
                change = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + extra + s.match, minlength=len(data) + 1)
                gone = np.cumsum(change[:len(data)]) > 0
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                inner = borders[(borders > 0) & (borders < len(data))]
                begins[inner] = gone[inner]
                sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[borders])
                removed, spans = sums(gone), sums(begins)
                texts, hashes = [], []
                missing = batch.column("missing")[i].values.to_pylist()
                for a, b, n, null in zip(borders.tolist(), borders[1:].tolist(), removed.tolist(), missing):
                    kept = (data[a:b][~gone[a:b]] if n else data[a:b]).tobytes()
                    texts.append(None if null else kept.decode(errors="ignore"))
                    hashes.append(hashlib.sha256(kept).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rows")[i].values, pa.array(texts, pa.string()), pa.array(np.diff(borders)), pa.array(removed),
                     pa.array(spans), pa.array(hashes, pa.string())],
                    names=["row", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    row = runs.schema["rows"].dataType.elementType.simpleString()
    found = runs.join(cuts.hint("shuffle_hash"), "run", "left").select("rows", "borders", "missing", "text", "cuts")
    return found.mapInArrow(cut, f"row {row}, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def keep_first_passages(docs: DataFrame, settings: SuffixSettings = SuffixSettings()) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a document that consists of them is left out.

    All columns stay, and ``n_chars``, where there is one, is the length of the text returned.
    """
    found = without_repeats(docs, settings=settings).where("n_removed = 0 or n_removed < n_bytes")
    columns = {c: F.col("text") if c == "text" else F.col("row").getField(c) for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return found.select([column.alias(c) for c, column in columns.items()])


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of what is left."""
    found = without_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
