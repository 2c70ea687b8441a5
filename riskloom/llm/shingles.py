"""Word shingles of whole documents as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from riskloom.llm.bytetext import LOWER_TABLE, NOT_SPACE, mixed, span_hashes, word_spans

SHINGLE_WORDS = 5
_FACTORS = np.array([pow(0xC2B2AE3D27D4EB4F, k, 2**64) for k in range(SHINGLE_WORDS)], np.uint64)


def shingle_sets(data: np.ndarray, borders: np.ndarray, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each document; words are split at ASCII white space, A-Z lower-cased.

    A document with fewer words than ``width`` has its whole word sequence as one shingle, one without words none.
    """
    starts, ends = word_spans(data, borders, NOT_SPACE)
    words = span_hashes(LOWER_TABLE[data], starts, ends)
    cuts = np.searchsorted(starts, borders)
    grams = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        grams += words[k:k + len(grams)] * _FACTORS[k]
    grams = mixed(grams)
    sets = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a >= width:
            found = np.sort(grams[a:b - width + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif b > a:
            short = (words[a:b] * _FACTORS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mixed(mixed(np.array([short], np.uint64))))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
