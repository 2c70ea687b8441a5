"""Whole texts as UTF-8 bytes inside Arrow tasks: blocks of documents, word borders and word hashes.

The helpers work on the text buffer of an Arrow batch, so that one numpy call covers many documents. Memory
follows the block size, and a document longer than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_RANDOM = np.random.default_rng(20_240_229)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 borders of its rows; a null is an empty row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    borders = np.frombuffer(offsets, np.int64 if wide else np.int32)
    borders = borders[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), borders - borders[0]
    return np.frombuffer(data, np.uint8)[borders[0]:borders[-1]], borders - borders[0]


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, text bytes, row borders) for runs of whole documents of about ``block_bytes``."""
    for batch in batches:
        data, borders = text_buffer(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(borders, borders[start] + block_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield (
                batch.slice(start, end - start),
                data[borders[start]:borders[end]],
                borders[start:end + 1] - borders[start],
            )
            start = end


def word_spans(data: np.ndarray, borders: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes; a document border always ends a word.

    ``is_word`` says for each of the 256 byte values whether it belongs to a word.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inside = is_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    inner = borders[(borders > 0) & (borders < len(data))]
    first[inner] = inside[inner]
    last[inner - 1] = inside[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 2**64), np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_POWERS = _powers(1 << 12)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: int = 1 << 18) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes give equal hashes wherever they stand.

    Spans are taken in runs of about ``step`` bytes of text, so memory doesn't follow the document's length.
    """
    global _POWERS
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        to = max(int(np.searchsorted(ends, origin + step, side="right")), at + 1)
        length = int(ends[to - 1]) - origin
        if len(_POWERS[0]) <= length:
            _POWERS = _powers(1 << (length + 1).bit_length())
        up, down = _POWERS
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[origin:origin + length]] * up[:length], out=sums[1:])
        a, b = starts[at:to] - origin, ends[at:to] - origin
        out[at:to] = (sums[b] - sums[a]) * down[a]
        at = to
    return mixed(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that any bits of the result serve as a hash."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_table(separators: bytes) -> np.ndarray:
    """For each byte value whether it belongs to a word, given the separators."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


LOWER_TABLE = np.frombuffer(LOWER, np.uint8)
NOT_SPACE = word_table(WHITESPACE)
