"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton accepts every run of words that occurs in a test item. Each document is streamed through it once;
the length of the longest item run that ends at a word tells whether a window of the item ends there. A window
is ``window`` consecutive words of an item, or the whole item where it has fewer words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bytetext import text_buffer
from riskloom.llm.stages import written
from riskloom.sources.tables import read_table

WINDOW = 10
PART_BYTES = 1 << 21
# Lower-cases A-Z and turns every ASCII character other than a letter or a digit into a blank.
NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


class ItemAutomaton:
    """Suffix automaton over word sequences, with the items that own each window."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int = WINDOW):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.owners: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            words = text.translate(NORMAL).split()
            last = 0
            for word in words:
                last = self._extend(last, word)
            n = min(window, len(words))
            for i in range(len(words) - n + 1 if n else 0):
                self.owners.setdefault(tuple(words[i:i + n]), set()).update([] if item is None else [item])
        self.sizes = sorted({len(w) for w in self.owners})
        least = self.sizes[0] if self.sizes else 1
        self.gram = min(4, least)
        self.stride = least - self.gram + 1
        self.grams = {w[k:k + self.gram] for w in self.owners for k in range(len(w) - self.gram + 1)}

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state that ``word`` leads to from ``state``, cut off at the length reached from there."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = twin
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans (first, last) that lie in windows, and the items that own those windows.

        Every window holds one of the short grams that begin at multiples of ``stride``, so streaming starts at
        those grams that an item has, and goes on as long as the match reaches back to the gram. The next gram carries on
        from there, so no word is streamed twice.
        """
        found: list[list[int]] = []
        items: set[str] = set()
        if not self.sizes:
            return [], items
        columns = [words[k::self.stride] for k in range(self.gram)]
        at = state = matched = 0
        for i, gram in enumerate(zip(*columns)):
            if gram in self.grams:
                first = i * self.stride - self.stride + 1  # where a window with this gram may begin
                if first > at:
                    at, state, matched = first, 0, 0
                at, state, matched = self._stream(words, i * self.stride, at, state, matched, found, items)
        return [(a, b) for a, b in found], items

    def _stream(
        self, words: list[bytes], anchor: int, at: int, state: int, matched: int, found: list[list[int]], items: set[str]
    ) -> tuple[int, int, int]:
        """Track the longest item run ending at each word from ``at`` on, until none reaches back to ``anchor``.

        Gives the place, state and length to carry on with.
        """
        moves, links, lengths, least = self.next, self.link, self.length, self.sizes[0]
        while at < len(words) and (at <= anchor or at - matched <= anchor):
            word = words[at]
            while state and word not in moves[state]:
                state = links[state]
                matched = lengths[state]
            state = moves[state].get(word, 0)
            matched = matched + 1 if state else 0
            at += 1
            if matched >= least:
                for n in self.sizes:
                    if n > matched:
                        break
                    owners = self.owners.get(tuple(words[at - n:at]))
                    if owners is not None:
                        items |= owners
                        first, last = at - n, at - 1
                        while found and found[-1][1] >= first - 1:
                            a, b = found.pop()
                            first, last = min(first, a), max(last, b)
                        found.append([first, last])
        return at, state, matched


def _scanner(
    items: list[tuple[str | None, str]], window: int, columns_out: list[str], change: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(((i, t.encode()) for i, t in items), window)
        for batch in batches:
            data, borders = text_buffer(batch.column("text"))
            edges = borders.tolist()
            before, known = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            counts, spans, owners = [], [], []
            for i, (a, b) in enumerate(zip(edges, edges[1:])):
                words = data[a:b].tobytes().translate(NORMAL).split()
                found, items_here = automaton.hits(words)
                counts.append(len(words))
                spans.append([{"first": x, "last": y} for x, y in found] + (before[i] or []))
                owners.append(sorted(items_here | set(known[i] or [])))
            columns = {n: batch.column(n) for n in batch.schema.names} | {
                "n_words": pa.array(counts, pa.int64()),
                "spans": pa.array(spans, batch.schema.field("spans").type),
                "items": pa.array(owners, batch.schema.field("items").type),
            }
            found_here = pa.RecordBatch.from_arrays([columns[n] for n in columns_out], names=columns_out)
            yield change(found_here) if change else found_here

    return scan


def item_matches(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    part_bytes: int = PART_BYTES,
    change: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """The benchmark windows found in each text; ``row`` holds the other columns of ``docs``.

    Gives ``n_words``, ``spans`` (first and last word of runs that lie in windows; runs may overlap where the
    items came in several parts) and ``items`` (distinct owners, sorted as strings). A null or wordless text has
    no spans. Rows with one id are judged each by itself. An item without an id still marks words but is not
    named; an item without words has no window; without items nothing is found.

    The items travel to the tasks in parts of about ``part_bytes``. A benchmark of several parts takes a pass for each, with
    the texts written in between, so it costs time and not memory: neither a task nor the driver holds more than a part. ``change`` turns what was found, together with ``text``, into batches of
    ``row`` and ``text``; that happens in the same Python worker.
    """
    chosen = items.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("body")).where("body is not null")
    total = chosen.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    parts = max(1, -(-total // part_bytes))
    found = docs.select(
        F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("row"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first:int,last:int>>").alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    for part in range(parts):
        rows = chosen.where(F.pmod(F.xxhash64("body"), F.lit(parts)) == part).collect() if total else []
        last = part == parts - 1
        kept = found.drop("text") if last and not change else found
        out = found.select("row", "text") if last and change else kept
        found = found.mapInArrow(_scanner([(r.item, r.body) for r in rows], window, kept.columns, change if last else None), out.schema)
        found = found if last else written(found, "benchmark-pass")
    return found


def hit_words(spans: str = "spans") -> F.Column:
    """Number of distinct words in possibly overlapping spans."""
    return F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))))).cast("long")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats a benchmark item, and which items."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = item_matches(docs, read_table(spark, source_dir, "benchmark"))
    n_hit = hit_words()
    return found.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


WORD = re.compile(rb"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def without_matches(docs: DataFrame, items: DataFrame, max_share: float = 0.5) -> DataFrame:
    """Documents with every run of words that ``item_matches`` finds cut out of ``text``, short items included.

    A document whose cut runs hold more than ``max_share`` of its words is left out. All columns of ``docs`` are
    kept, and ``n_chars``, where there is one, is the length of the text returned. Other texts stay as they are.
    """
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, spans = batch.column("text").to_pylist(), batch.column("spans").to_pylist()
        keep = []
        for i, runs in enumerate(spans):
            inside = sorted({w for s in runs or [] for w in range(s["first"], s["last"] + 1)})
            if inside:
                body = texts[i].encode()
                borders = [m.span() for m in WORD.finditer(body)]
                keep.append(len(inside) <= max_share * len(borders))
                out, at = [], 0
                for j, w in enumerate(inside):
                    if not j or inside[j - 1] != w - 1:
                        out.append(body[at:borders[w][0]])
                    at = borders[w][1]
                texts[i] = b"".join([*out, body[at:]]).decode()
            else:
                keep.append(True)
        return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"]).filter(pa.array(keep))

    clean = item_matches(docs, items, change=cut)
    columns = {c: F.col("text") if c == "text" else F.col("row").getField(c) for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select([column.alias(c) for c, column in columns.items()])
