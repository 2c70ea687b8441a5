"""Periodic runs against a search that tries every period."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.periodic_runs import RunSettings, find_runs, periodic_runs, run_report


def plain_runs(words, least_words=24, repeats=3):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least_words, repeats * q):
                found.setdefault((start, end), q)
            start = end - q + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def repeating(rng, size):
    """Made-up word numbers in which some stretches repeat, a few with a flaw."""
    out = []
    while len(out) < size:
        base = [rng.randrange(rng.choice([2, 5, 1000])) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 12, 13, 18, 19, 40, 100]))]
        out += base * rng.choice([1, 1, 2, 3, 4, 6]) + base[:rng.randrange(len(base) + 1)]
        if rng.random() < 0.3:
            out[rng.randrange(len(out))] = 7
    return out


@pytest.mark.parametrize("seed", range(40))
def test_runs_match_a_search_of_every_period(seed):
    rng = random.Random(seed)
    docs = [repeating(rng, rng.choice([0, 1, 5, 30, 200, 900])) for _ in range(6)]
    borders = np.cumsum([0, *map(len, docs)])
    words = np.array([w for d in docs for w in d], np.uint64)
    wanted = [(a + int(at), n, q) for at, d in zip(borders, docs) for a, n, q in plain_runs(d)]
    assert [tuple(r) for r in find_runs(words, borders).tolist()] == wanted


def test_report_on_odd_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "word", "a " * 50, "la li\tlu\n" * 9 + "end", "é ü " * 20, " ".join(map(str, range(100))),
             " ".join(map(str, repeating(rng, 30_000))), "a " * 50]
    texts += [" ".join(map(str, repeating(rng, 400))) for _ in range(20)]
    rows = [(i // 2, t, "other", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, row string")
    wanted = []
    for number, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 5000 else find_runs(np.array([hash(w) & 2**63 - 1 for w in words], np.uint64), np.array([0, len(words)])).tolist()
        gone = {w for a, n, q in runs for w in range(a + q, a + n)}
        top = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        wanted.append((number, len(runs), *top, top[1] and 1000 * top[1] // top[2],
                       sha("".join(f"{a},{n},{q}\n" for a, n, q in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    order = lambda rows: sorted(rows, key=str)
    assert order(map(tuple, run_report(docs).collect())) == order(wanted)
    assert periodic_runs(docs).select("row.*").columns == ["doc_id", "runs", "row"]
    assert run_report(docs.limit(0)).count() == 0


def test_settings_change_what_counts_as_a_run(spark):
    docs = spark.createDataFrame([(1, "x y z " * 4)], "doc_id long, text string")
    assert periodic_runs(docs).where(F.size("runs") > 0).count() == 0
    found = periodic_runs(docs, settings=RunSettings(words=12)).first()
    assert [tuple(r) for r in found.runs] == [(0, 12, 3)] and found.collapsed == "x y z"
