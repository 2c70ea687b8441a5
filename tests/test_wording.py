"""Change of wording and weekly red flags, on made-up filings worked out by hand and by plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from riskloom.operators.text import KEYWORD_CATEGORIES, MAX_TEXT_CHARS
from riskloom.operators.wording import signal_weeks, text_changes

PARSED = "cik string, filing_type string, filed_date string, raw_text string, anomaly_flags array<string>"


def test_change_against_the_most_similar_filing_of_the_previous_day(spark):
    filing = lambda cik, form, day, text: (cik, form, day, text, [])
    rows = [
        filing("1", "8-K", "2024-01-05", "Red green, blue."), filing("1", "8-K", "2024-01-05", "red ROT"), filing("1", "8-K", "2024-01-05", "red ROT"),
        filing("1", "8-K", "2024-02-01", "blue green red red"), filing("1", "8-K", "2024-02-01", "rot Über 7"),
        filing("1", "10-K", "2024-02-01", "red"), filing("1", "8-K", "2024-03-01", " ... "), filing("1", "8-K", "2024-04-01", "über rot 7"),
        filing("2", "8-K", "2024-04-01", "red"), filing("", "8-K", "2024-04-01", "red"), filing(None, "8-K", "2024-04-01", "red"),
        filing("1", "8-K", "2024-02-30", "red"), filing("1", "8-K", "2024-05-01", None),
    ]
    day = dt.date
    got = sorted(map(tuple, text_changes(spark.createDataFrame(rows, PARSED)).collect()), key=str)
    assert got == sorted([
        ("1", "8-K", day(2024, 1, 5), 3, None, None, None), ("1", "8-K", day(2024, 1, 5), 2, None, None, None),
        ("1", "8-K", day(2024, 2, 1), 3, day(2024, 1, 5), 1.0, 0), ("1", "8-K", day(2024, 2, 1), 3, day(2024, 1, 5), 0.25, 2),
        ("1", "10-K", day(2024, 2, 1), 1, None, None, None), ("1", "8-K", day(2024, 4, 1), 3, day(2024, 2, 1), 1.0, 0),
        ("2", "8-K", day(2024, 4, 1), 1, None, None, None)], key=str)


def test_weekly_shares_count_weeks_without_the_flag(spark):
    rng, names = random.Random(1), [n for n, _ in KEYWORD_CATEGORIES]
    rows = []
    for _ in range(150):
        filed = dt.date(2024, 1, 1) + dt.timedelta(days=7 * rng.choice([0, 1, 2, 5, 6]) + rng.randrange(7))
        rows.append((rng.choice("abcdefgh"), "8-K", str(filed), "text", rng.sample(names[:3], rng.choice([0, 0, 0, 1, 2]))))
    rows += rows[:20] + [("a", "8-K", "2024-01-02", "x" * MAX_TEXT_CHARS + " unusual volume", []), ("", "8-K", "2024-01-02", "", names), ("a", "8-K", "soon", "", names)]
    companies, raised = {}, {}
    for cik, _, filed, text, flags in rows:
        if cik and filed != "soon":
            filed = dt.date.fromisoformat(filed)
            week = filed - dt.timedelta(days=filed.weekday())
            companies.setdefault(week, set()).add(cik)
            for flag in flags + (["options_volume_spike"] if "unusual volume" in text else []):
                raised.setdefault((week, flag), set()).add(cik)
    expected = []
    for (week, flag), who in raised.items():
        before = [w for w in companies if w < week]
        earlier = sum(len(raised.get((w, flag), ())) for w in before) / sum(len(companies[w]) for w in before) if before else None
        expected.append((week, flag, len(who), len(companies[week]), len(who) / len(companies[week]), earlier))
    got = sorted(map(tuple, signal_weeks(spark.createDataFrame(rows, PARSED)).collect()))
    assert len(got) == len(expected)
    for a, b in zip(got, sorted(expected)):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4]) and a[5] == (b[5] if b[5] is None else pytest.approx(b[5]))
