"""Flag evidence, sections, search and bursts of filings against plain Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re

import pytest
from riskloom.operators.text import KEYWORD_CATEGORIES
from riskloom.plans import filings_marts
from riskloom.plans.filings import FilingsJob
from riskloom.sinks.lake import Lake
from riskloom.streaming.bursts import REPORTS, watch_bursts
from riskloom.streaming.raw_filings import TOPIC_SCHEMA, topic_stream


@pytest.fixture(scope="module")
def texts():
    """Made-up filing texts with phrases, headings and plain words, among them an empty and a null one."""
    rng, out = random.Random(6), [None, "", "Restatement", "Item 1A. Risk Item 1A. risk ITEM  8.01 Other xItem 2 No item 7 - Yes item 12.345 No"]
    phrases = [p for _, own in KEYWORD_CATEGORIES for p in own]
    for _ in range(40):
        words = [rng.choice(["Income", "growth,", "é7", "Item", "3", "4B.", "Über", "the", "9.01:", rng.choice(phrases), rng.choice(phrases).upper()]) for _ in range(rng.randrange(200))]
        out.append(" ".join(words))
    return [(f"u/{i}", t) for i, t in enumerate(out)]


def test_evidence_has_the_flags_of_the_filing(spark, sf001, monkeypatch):
    job = FilingsJob(spark, sf001)
    monkeypatch.setattr(filings_marts, "FilingsJob", lambda *_: job)
    shown = {}
    for r in filings_marts.filing_flag_evidence(spark, sf001).collect():
        shown.setdefault(r.filing_url, set()).add(r.anomaly_flag)
        assert r.phrase in r.passage.lower()
    flagged = job.parsed.where("size(anomaly_flags) > 0 and length(raw_text) <= 500000").select("filing_url", "anomaly_flags").collect()
    assert flagged and all(shown[r.filing_url] == set(r.anomaly_flags) for r in flagged)


def test_bursts_are_reported_live_and_once(spark, scratch_dir):
    rng, start = random.Random(8), dt.datetime(2024, 1, 1)
    messages = []
    for i in range(400):
        cik, filing = rng.randrange(6), rng.randrange(60)
        url = f"https://x/Archives/data/{cik}/{filing}/doc.htm" if i % 15 else "https://x/cgi-bin/page"
        time = start + dt.timedelta(hours=filing * 20 * (1 + cik % 3), minutes=rng.randrange(600))
        messages.append((b"K", json.dumps({"filing_url": url}).encode() if i % 40 else b"{broken", "t", 0, i, time))
    messages += messages[:30]
    first = {}
    for _, value, _, _, _, time in messages:
        m = re.search("/data/([^/]+)/([^/]+)/", value.decode())
        if m:
            first[m.groups()] = min(time, first.get(m.groups(), time))
    expected = []
    for cik in {c for c, _ in first}:
        times, run = sorted(t for (c, _), t in first.items() if c == cik), []
        for t in [*times, dt.datetime.max]:
            if run and t - run[-1] > dt.timedelta(hours=24):
                expected += [(cik, run[0], run[-1], len(run))] if len(run) >= 3 else []
                run = []
            run.append(t)
    lake = Lake(spark, scratch_dir + "/lake")
    for half in (messages[:200], messages[200:]):
        spark.createDataFrame(half, TOPIC_SCHEMA).repartition(2).write.mode("append").parquet(scratch_dir + "/topic")
        got = watch_bursts(topic_stream(spark, scratch_dir + "/topic", files_per_batch=1), lake)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) > 5
    assert lake.read(REPORTS).select("batch").distinct().count() >= 3
    again = watch_bursts(topic_stream(spark, scratch_dir + "/topic", files_per_batch=1), lake)
    assert again.exceptAll(got).isEmpty() and again.count() == len(expected)
