"""Hard negatives against a comparison of every anchor with every vector."""

import math

import numpy as np
import pytest

from riskloom.llm.hard_negatives import LengthBucket, NegativeSettings, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, norm string"


def plain_negatives(rows, every):
    points = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in (i for i in points if i % every == 0):
        v, own = points[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, label) for i, (w, label) in points.items() if i != a and len(w) == len(v))
        for p, positive, _ in [x for x in scored if x[2] == own][:5]:
            near = [(i, -n) for n, i, label in scored if label != own and -80 * p <= -100 * n <= -100 * p]
            out += [(a, positive, r + 1, i, -p, n) for r, (i, n) in enumerate(near[:5])]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors of uneven lengths, equal ones, and rows that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    rows = []
    for i in range(700):
        c = int(rng.integers(6))
        v = (centres[c] + rng.normal(size=16) * 0.5) * rng.lognormal(0, 0.4)
        rows.append((i, np.float32(v / 4).tolist(), (c + (i % 7 == 0)) % 6, "x"))
    for i, v, label in [(700, None, 1), (701, [None] * 16, 1), (702, [math.nan] * 16, 1), (703, [math.inf] * 16, 1), (704, [0.0] * 16, 2),
                        (710, [0.0] * 16, 2), (720, [0.25] * 20, 1), (721, [0.25] * 20, 1), (722, [0.2] * 20, 2), (730, [1.0] * 16, None)]:
        rows.append((i, v, label, "x"))
    return rows + [(800 + i, *rows[i][1:]) for i in range(30)]


@pytest.mark.parametrize("settings", [NegativeSettings(), NegativeSettings(block_rows=50, focus=2, tier=1.5)])
def test_negatives_match_a_full_search(spark, vectors, settings):
    found = hard_negatives(spark.createDataFrame(vectors, SCHEMA), "id % 10 = 0", settings)
    assert sorted(map(tuple, found.collect())) == plain_negatives(vectors, 10)


def test_repeated_rows_and_empty_tables(spark, vectors):
    found = hard_negatives(spark.createDataFrame(vectors + vectors[:50], SCHEMA), "id % 10 = 0")
    assert sorted(map(tuple, found.collect())) == plain_negatives(vectors, 10)
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "id % 10 = 0").count() == 0


def test_coordinates_rule_out_most_vectors_and_none_that_count():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(50, 16)), 100, axis=0) + rng.normal(size=(5000, 16)) * 0.2
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    bucket, looked_at = LengthBucket(points), 0
    for anchor in points[::100]:
        scores = points @ anchor
        limit = np.sort(scores)[-10]
        rows = bucket.feasible(anchor, float(np.linalg.norm(anchor)), limit, 4)
        assert set(np.flatnonzero(scores >= limit)) <= set(rows)
        looked_at += len(rows)
    assert looked_at < 50 * 5000 / 5
