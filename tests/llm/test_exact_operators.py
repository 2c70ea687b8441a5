"""Corpus operators with exact results, against plain versions over small tables with odd rows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from riskloom.llm.benchmark_automaton import ItemAutomaton, item_matches, hit_words, without_matches
from riskloom.llm.chat_perspectives import END, rotate_perspectives
from riskloom.llm.components import components
from riskloom.llm.signature_trees import JaccardSettings, keep_one_of_each, near_duplicates
from riskloom.llm.source_schedule import mix_plan, mixed_texts, source_targets
from riskloom.llm.suffix_dedup import SuffixSettings, keep_first_passages, merge_runs, without_repeats
from riskloom.llm.url_cascade import RULES, judge_urls

DOCS = "doc_id long, text string, source string, row string"


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: random words, near copies, shared passages, nulls, blanks, accents and one long text."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, texts = text(30), [None, "", "   ", "one two", "One TWO", "a b c d e"]
    for _ in range(25):
        base = text(rng.randint(20, 120))
        texts.append(base)
        for _ in range(rng.randint(0, 4)):
            own = base.split(" ")
            own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
        texts.append(f"{text(15)} {passage}\n{text(10)}")
    texts += [text(5000), texts[8], texts[8].upper()]
    rng.shuffle(texts)
    return [(i * 3, t, f"s{i % 4}" if i % 7 else None, "x") for i, t in enumerate(texts)]


def plain_repeats(rows, size):
    first = {}
    for number, text, *_ in rows:
        data = (text or "").encode()
        for p in range(len(data) - size + 1):
            first[data[p:p + size]] = min(number, first.get(data[p:p + size], number))
    out = {}
    for number, text, *_ in rows:
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - size + 1):
            if first[data[p:p + size]] < number:
                gone |= set(range(p, p + size))
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        out[number] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("settings", [
    SuffixSettings(), SuffixSettings(run_bytes=4000, merge_bytes=9000), SuffixSettings(run_bytes=3000, merge_bytes=5000, hot_documents=3)])
def test_repeated_passages_match_a_byte_by_byte_search(spark, corpus, settings):
    found = without_repeats(spark.createDataFrame(corpus, DOCS).repartition(3), settings=settings)
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found.collect()}
    assert got == plain_repeats(corpus, 50)
    assert sum(v[1] for v in got.values()) > 1000


def test_merge_of_sorted_runs_keeps_order_and_shared_lengths():
    rng = random.Random(1)
    runs = []
    for _ in range(5):
        keys = sorted(bytes(rng.choice(b"ab") for _ in range(6)) for _ in range(rng.randint(0, 20)))
        shared = [next((i for i in range(6) if a[i] != b[i]), 6) for a, b in zip(keys, keys[1:])]
        runs.append((keys, [0, *shared][:len(keys)]))
    order, lengths = merge_runs(runs)
    left = [iter(keys) for keys, _ in runs]
    merged = [next(left[r]) for r in order]
    assert merged == sorted(k for keys, _ in runs for k in keys)
    assert lengths[1:] == [next((i for i in range(6) if a[i] != b[i]), 6) for a, b in zip(merged, merged[1:])]


def test_cut_documents_keep_their_columns(spark, corpus):
    docs = spark.createDataFrame(corpus, DOCS)
    out = keep_first_passages(docs)
    assert out.columns == docs.columns
    kept = {r.doc_id: r.text for r in out.collect()}
    same = {n for n, found in plain_repeats(corpus, 50).items() if found[1] == 0}
    assert all(kept[n] == text for n, text, *_ in corpus if n in same)


def plain_groups(rows):
    sets = {}
    for number, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[number] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {n: n for n in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return {n: (len(s), group[n]) for n, s in sets.items()}


@pytest.mark.parametrize("block", [1 << 20, 150])
def test_near_duplicate_groups_match_all_pairs(spark, corpus, block):
    found = near_duplicates(spark.createDataFrame(corpus, DOCS).repartition(3), settings=JaccardSettings(block_shingles=block))
    want = plain_groups(corpus)
    assert {r.id: (r.n_shingles, r.component_id) for r in found.collect()} == want
    assert len({g for _, g in want.values()}) < len(want) - 20


def test_one_document_of_each_group_stays(spark, corpus):
    rows = [*corpus, corpus[10], (None, "text without a number", None, "x")]
    kept = keep_one_of_each(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "source", "row"]
    want = {n for n, (_, g) in plain_groups(corpus).items() if n == g}
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(want)
    assert kept.where("doc_id is null").count() == 1


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(100, 101), (5, 5)], "a long, b long"))
    found = components(links).groupBy("component").agg(F.min("id").alias("low"), F.count("*").alias("n")).collect()
    assert sorted((r.low, r.n) for r in found) == [(0, 61), (100, 2)]


def test_a_long_copied_item_is_streamed_once():
    rng, moves = random.Random(3), []
    words = [b"w%d" % rng.randrange(2000) for _ in range(8000)]
    automaton = ItemAutomaton([("long", b" ".join(words)), ("short", b" ".join(words[100:112]))])

    class Counted(list):
        def __getitem__(self, key):
            moves.append(key)
            return super().__getitem__(key)

    automaton.next = Counted(automaton.next)
    assert automaton.hits([b"before", *words, b"between", *words[50:70], b"after"]) == ([(1, 8000), (8002, 8021)], {"long", "short"})
    assert len(moves) < 4 * len(words)


def test_benchmark_windows_match_a_plain_search(spark, corpus):
    clean = lambda t: [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
    long = clean(corpus[40][1] or corpus[41][1])
    items = [("b", " ".join(long[3:25])), ("a", "one, two"), ("c", None), ("d", "!?"), (None, "a b c d e"), ("e", " ".join(long[3:25]))]
    found = item_matches(spark.createDataFrame(corpus, DOCS).repartition(2), spark.createDataFrame(items, "item_id string, text string"), part_bytes=200)
    got = {r.number: (r.n_words, r.n_hit, r.items) for r in found.select(F.col("row.doc_id").alias("number"), "n_words", hit_words().alias("n_hit"), "items").collect()}
    want = {}
    for number, text, *_ in corpus:
        words, hit, owners = clean(text), set(), set()
        for item, body in items:
            own = clean(body)
            n = min(10, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    owners |= {item} - {None}
        want[number] = (len(words), len(hit), sorted(owners))
    assert got == want
    assert any(v[1] for v in want.values())


def test_documents_without_benchmark_passages(spark):
    item = " ".join(f"q{i}" for i in range(12))
    rows = [(1, f"before this {item}, " + "after it " * 20, "s", "x"), (2, item, "s", "x"), (3, None, "s", "x"), (4, "clean text", "s", "x")]
    out = without_matches(spark.createDataFrame(rows, DOCS), spark.createDataFrame([("i", item)], "item_id string, text string"))
    kept = {r.doc_id: r.text for r in out.collect()}
    assert set(kept) == {1, 3, 4} and kept[3] is None and kept[4] == "clean text"
    assert "q5" not in kept[1] and kept[1].startswith("before this") and "after it" in kept[1]


def test_short_benchmark_items_are_cut_wherever_they_stand(spark):
    rows = [(1, "the quiz asks Who wrote Hamlet? and then goes on with other things", "s", "x"), (2, "who wrote hamlet is asked here among many other words", "s", "x")]
    out = without_matches(spark.createDataFrame(rows, DOCS), spark.createDataFrame([("i", "Who wrote Hamlet?")], "item_id string, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {
        1: "the quiz asks ? and then goes on with other things", 2: " is asked here among many other words"}


def plain_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(h + p, v) for h, p, v in RULES if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    rule, verdict = max(fits, key=lambda r: len(r[0]), default=(None, "allow"))
    return host, path, rule, verdict


def test_url_verdicts_match_the_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://net/", "http://NET", "https://a.example.net/en/x?y=/de/", "https://example.net/enx",
            "https://xexample.com/de/a", "https://b.a.example.com/de/a#b", "ftp://site.org/fr/", "http://org/fr/x://y", "http://x.net?/en/", "http://.org/fr/\n"]
    urls += [f"https://h{i}.{d}/{p}/{i}" for i in range(40) for d in ("example.net", "example.com", "org", "info") for p in ("en", "de", "fr")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules=()).collect()} == {"allow"}


def test_mix_meets_its_targets_and_returns_whole_texts(spark, corpus):
    docs = spark.createDataFrame(corpus, DOCS)
    plan = mix_plan(docs, block_words=50).collect()
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((r.doc_id, r.size) for r in plan) == sorted((n, count(t)) for n, t, *_ in corpus)
    source = {n: s for n, _, s, _ in corpus}
    for name in set(source.values()):
        own = [r for r in plan if source[r.doc_id] == name]
        assert all(r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].target <= 2 * own[0].source_size == 2 * sum(r.size for r in own)
    assert sorted(plan) == sorted(mix_plan(docs.repartition(5), block_words=50).collect())
    pieces = mixed_texts(docs, block_words=50).collect()
    assert sum(count(p.text) for p in pieces) == sum(r.taken for r in plan) == sum(p.words for p in pieces)


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        full = {s for s in free if left * weight[s] / sum(weight[x] for x in free) > most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 5, "b": 900, "c": 20, None: 70}, {"b": 0, "a": 3}, {None: 10}, {"Z": 40, "a": 1, "é": 60, "d": 7, "e": 300, None: 2}])
def test_targets_of_the_mix_match_resharing_step_by_step(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    found = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert found == {s: pytest.approx(t) for s, t in plain_targets(sizes).items()}


def test_mix_cuts_documents_that_share_an_id_by_their_own_words(spark):
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t))
    # The texts without an id, and those with the same id, are made up for this test.
    rows = [(None if i % 2 else 4, " ".join(f"t{i}x{j}" for j in range(5 + 13 * i)), "s", "x") for i in range(12)]
    docs = spark.createDataFrame(rows, DOCS)
    pieces = mixed_texts(docs, share=1.0, block_words=50).collect()
    assert all(count(p.text) == p.words for p in pieces)
    assert sorted(w for p in pieces for w in p.text.split()) == sorted(w for _, t, *_ in rows for w in t.split())


def test_every_speaker_gets_a_view_of_the_dialogue(spark):
    # The dialogue is made up for this test.
    turns = [("c", 1, "ann", "hi", 0), ("c", 2, "bob", None, 0), ("c", 0, "system", "be kind", 0), ("c", 3, None, "é?", 0), ("c", 4, "ann", "bye", 0)]
    rows = {r.speaker: r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id string, turn int, role string, text string, part int")).collect()}
    assert set(rows) == {"ann", "bob", "unknown"}
    view = rows["ann"]
    assert [view.text[m.start:m.start + m.length] for m in view["mask"]] == [f"hi{END}", f"bye{END}"]
    assert "<|user name=bob|>" in view.text and "<|user name=ann|>" not in view.text
    assert view.text.startswith("<|system|>\nbe kind")


def test_every_part_of_a_long_dialogue_has_its_context(spark):
    # The dialogue is made up for this test: ann leaves after turn 200, eve comes at turn 300.
    who = lambda i: "system" if i == 0 else "bob" if i % 2 else "ann" if i <= 200 else "eve" if i >= 300 else "bob"
    turns = [("c", i, who(i), f"words {i}.") for i in range(600)] + [("short", 0, "ann", "hi")]
    views = rotate_perspectives(spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")).collect()
    long = sorted((r for r in views if r.conv_id == "c"), key=lambda r: r.part)
    assert [(r.part, r.speaker) for r in views if r.conv_id == "short"] == [(0, "ann")]
    assert sorted((r.part, r.speaker) for r in long) == [(p, s) for p in range(3) for s in ("ann", "bob", "eve")]
    assert all(r.text.startswith(f"<|system|>\nwords 0.{END}") and r.text.count("<|system|>") == 1 for r in long)
    assert all(f"words {256 * r.part - 1}.{END}" in r.text for r in long if r.part)
    for speaker in ("ann", "bob", "eve"):
        learned = [r.text[m.start:m.start + m.length] for r in long if r.speaker == speaker for m in r["mask"]]
        assert learned == [f"words {i}.{END}" for i in range(600) if who(i) == speaker]


def test_dialogues_are_cut_by_rows_whatever_their_turn_numbers(spark):
    # The dialogues are made up for this test: one turn number for all, no numbers at all, and one row said 1,000 times.
    turns = [("one", 5, "ann" if i % 3 else "bob", f"{i:04}") for i in range(700)] + [(None, None, "ann", f"{i:04}") for i in range(300)]
    turns += [("again", 1, "ann", "yes")] * 1000 + [("again", None, "bob", "late"), ("again", 0, "system", "first")]
    schema = "conv_id string, turn int, role string, text string"
    views = rotate_perspectives(spark.createDataFrame(turns, schema).repartition(7)).collect()
    assert {(r.conv_id, r.part, r.speaker) for r in views} == {
        *(("one", p, s) for p in range(3) for s in ("ann", "bob")), *((None, p, "ann") for p in range(2)), *(("again", p, s) for p in range(4) for s in ("ann", "bob"))}
    assert max(len(r["mask"]) for r in views) <= 256
    for dialogue, speaker in {(r.conv_id, r.speaker) for r in views}:
        own = sorted((r for r in views if (r.conv_id, r.speaker) == (dialogue, speaker)), key=lambda r: r.part)
        learned = [r.text[m.start:m.start + m.length] for r in own for m in r["mask"]]
        assert learned == sorted(f"{t[3]}{END}" for t in turns if (t[0], t[2]) == (dialogue, speaker))
        assert dialogue != "again" or all(r.text.startswith(f"<|system|>\nfirst{END}") for r in own)
    assert rotate_perspectives(spark.createDataFrame([], schema)).isEmpty()


def test_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert without_repeats(docs).count() == near_duplicates(docs).count() == mix_plan(docs).count() == mixed_texts(docs).count() == 0
    assert item_matches(docs, spark.createDataFrame([], "item_id string, text string")).count() == 0
