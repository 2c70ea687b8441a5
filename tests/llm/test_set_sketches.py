"""Near duplicates by registers against a comparison of all pairs."""

import random

import numpy as np
import pytest

from riskloom.llm.set_sketches import SketchSettings, likely_similarity, merged, set_registers, sketch_duplicates


def plain_groups(rows, percent, width=5):
    sets = {}
    for i, (_, text) in enumerate(rows):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    top = list(range(len(rows)))
    find = lambda x: x if top[x] == x else find(top[x])
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and (rows[i][0] == rows[j][0] or 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both)):
                top[find(i)] = find(j)
    lowest = {}
    for i, (number, _) in enumerate(rows):
        lowest[find(i)] = min(number, lowest.get(find(i), number))
    return sorted((number, len(sets[i]), lowest[find(i)], lowest[find(i)] == number) for i, (number, _) in enumerate(rows))


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: families of copies with a few changed words, chains of changes, short and empty ones."""
    rng = random.Random(9)
    word = lambda: f"Wörd{rng.randrange(3000)}"
    texts = [None, "", " \t", "one", "ONE", "one two", "a b c d e", "a b c d e f"]
    shared = [word() for _ in range(40)]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 250))] + shared[:rng.randrange(41)]
        for _ in range(rng.randint(1, 9)):
            own = list(base)
            for _ in range(rng.randrange(5)):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
            if rng.random() < 0.4:
                base = own
    texts += [" ".join(word() for _ in range(6000)), texts[8], texts[9].upper().replace("Ö", "ö")]
    rng.shuffle(texts)
    return [(3 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("settings", [SketchSettings(), SketchSettings(percent=75), SketchSettings(block=1500)])
def test_groups_match_a_comparison_of_all_pairs(spark, copies, settings):
    docs = spark.createDataFrame([(*r, "x", 1) for r in copies], "doc_id long, text string, name string, n int")
    found = sorted(map(tuple, sketch_duplicates(docs, settings=settings).collect()))
    assert found == plain_groups(copies, settings.percent)


def test_rows_without_an_id_and_ids_with_several_texts(spark):
    text = " ".join(map(str, range(40)))
    rows = [(None, text), (None, None), (5, text), (7, text), (7, "another text that stands alone here"), (9, "another text that stands alone here"), (11, None)]
    found = sketch_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, [
        (None, 36, None, True), (None, 0, None, True), (5, 36, 5, True), (7, 36, 5, False), (7, 2, 5, False), (9, 2, 5, False), (11, 0, 11, True)]))
    assert sketch_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_registers_estimate_similarity_and_merge():
    s = SketchSettings(bands=200)
    both, one, two = np.split(np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64), [2000, 2400])
    a, b = np.concatenate([both, one]), np.concatenate([both, two])
    x, y, union = set_registers([a, b, np.concatenate([a, two])], s)
    assert (merged(x, y) == union).all()
    guess = likely_similarity(np.array([(x > y).sum()]), np.array([(x < y).sum()]), len(a), np.array([len(b)]), s.registers)
    assert abs(guess[0] - 2000 / 3000) < 0.05
