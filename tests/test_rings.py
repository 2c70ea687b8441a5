"""Provider rings against a plain comparison of all providers."""

from __future__ import annotations

import random

import pytest

from riskloom.operators.rings import lowest_reachable, provider_links, provider_rings
from riskloom.sinks.lake import Lake


@pytest.fixture()
def materialize(spark, scratch_dir):
    return Lake(spark, scratch_dir).checkpoint


def made_up_visits(seed: int) -> dict[str, set[str]]:
    """Patients of 60 made-up providers: busy patients whom nearly all see, shared lists, and patients of their own."""
    rng = random.Random(seed)
    lists = [[f"list{i}-{j}" for j in range(12)] for i in range(12)]
    seen = {}
    for p in range(60):
        own = {f"own{p}-{j}" for j in range(rng.choice([0, 5, 40, 120]))}
        busy = {f"busy{j}" for j in range(4) if rng.random() < 0.9}
        seen[f"P{p:02}"] = own | busy | set(rng.sample(rng.choice(lists), rng.randrange(0, 9)))
    return {p: s for p, s in seen.items() if s}


@pytest.mark.parametrize("seed, min_shared, min_overlap", [(1, 3, 0.05), (2, 1, 0.05), (3, 5, 0.2), (4, 3, 0.0)])
def test_links_are_those_of_all_pairs(spark, materialize, seed, min_shared, min_overlap):
    seen = made_up_visits(seed)
    expected = {}
    for a in seen:
        for b in seen:
            shared, union = len(seen[a] & seen[b]), len(seen[a] | seen[b])
            if a < b and shared >= min_shared and shared / union >= min_overlap:
                expected[a, b] = (shared, shared / union)
    visits = spark.createDataFrame([(p, x) for p, s in seen.items() for x in s], "provider_id string, beneficiary_id string")
    got = provider_links(visits, materialize, min_shared, min_overlap).collect()
    assert {tuple(sorted((r.a, r.b))): (r.shared, r.overlap) for r in got} == expected and len(got) == len(expected) > 0


def test_an_overlap_of_exactly_the_limit_links(spark, materialize):
    seen = {"A": set(range(60)), "B": set(range(57, 60)), "C": set(range(55, 58)) | {99}}  # 3 of 60 is 5 %, 3 of 61 less
    visits = spark.createDataFrame([(p, str(x)) for p, s in seen.items() for x in s], "provider_id string, beneficiary_id string")
    assert [(r.shared, r.overlap) for r in provider_links(visits, materialize).collect()] == [(3, 0.05)]


def test_long_chains_and_circles_have_one_lowest_id(spark, materialize):
    rng = random.Random(9)
    names = [f"n{i:04}" for i in range(700)]
    rng.shuffle(names)
    chain, circle, hub = names[:500], names[500:600], names[600:]
    links = list(zip(chain, chain[1:])) + list(zip(circle, circle[1:] + circle[:1])) + [(hub[0], x) for x in hub[1:]]
    got = lowest_reachable(spark.createDataFrame(links + links[:5], "a string, b string"), materialize).collect()
    expected = {n: min(group) for group in (chain, circle, hub) for n in group if n != min(group)}
    assert {r.id: r.lowest for r in got} == expected and len(got) == len(expected)


def test_rings_carry_their_figures(spark, materialize):
    links = spark.createDataFrame([("B", "C", 3, 0.1), ("D", "C", 4, 0.3), ("X", "Y", 9, 1.0)], "a string, b string, shared long, overlap double")
    fraudulent = spark.createDataFrame([("D",), ("B",), ("Z",)], "provider_id string")
    assert sorted(map(tuple, provider_rings(links, fraudulent, materialize).collect())) == [
        ("B", "B", 3, 1, 0.1, 2), ("C", "B", 3, 2, 0.3, 2), ("D", "B", 3, 1, 0.3, 2), ("X", "X", 2, 1, 1.0, 0), ("Y", "X", 2, 1, 1.0, 0)]
    assert provider_rings(links.limit(0), fraudulent, materialize).isEmpty()


def test_a_large_provider_is_not_compared_with_small_ones(spark, materialize):
    busy = {f"busy{i}" for i in range(49)}
    seen = {"X": busy, "Y": busy, "big": busy | {f"big{i}" for i in range(951)}}
    seen |= {f"small{i:02}": {f"big{i * 5 + j}" for j in range(5)} | {f"own{i}-{j}" for j in range(5)} for i in range(20)}
    visits = spark.createDataFrame([(p, x) for p, s in seen.items() for x in s], "provider_id string, beneficiary_id string")
    stored = {}

    def keep(df, name):
        stored[name] = materialize(df, name)
        return stored[name]

    assert [tuple(sorted((r.a, r.b))) for r in provider_links(visits, keep).collect()] == [("X", "Y")]
    assert stored["ring_pairs"].count() == 1
