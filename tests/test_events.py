"""Search hits → events, topic messages and message decoding on rows built here (all values made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from riskloom.operators import events as E

HIT_SCHEMA = (
    "_id string, _source struct<root_forms: array<string>, form_type: string, file_date: string, "
    "period_of_report: string>, poll_timestamp timestamp"
)
DIR_SCHEMA = (
    "cik string, name string, tickers array<string>, "
    "filings struct<recent: struct<accessionNumber: array<string>, primaryDocument: array<string>>>"
)
TS = dt.datetime(2024, 1, 2, 3, 4, 5)


def _hits(spark, rows):
    return spark.createDataFrame([(i, s, TS) for i, s in rows], HIT_SCHEMA)


def _directory(spark):
    return spark.createDataFrame(
        [
            ("1000009", "Alpha Corp ", ["ALP", "ALPB"],
             {"recent": {"accessionNumber": ["0001000009-24-000119", "0001000009-24-000119", "0001000009-24-000200"],
                         "primaryDocument": ["alp-1.htm", "dup.htm", ""]}}),
            ("1000002", "Beta SA", [], {"recent": {"accessionNumber": ["0001000002-24-000001"], "primaryDocument": []}}),
        ],
        DIR_SCHEMA,
    )


def _events(spark, rows):
    out = E.hits_to_events(_hits(spark, rows), _directory(spark), F.lit(TS).cast("timestamp"))
    return {r["_key"]: r for r in out.withColumn("_key", F.col("filing_url")).collect()}, out


def test_document_address_first_listing_wins(spark):
    rows = [("0001000009-24-000119:ex31.htm", (["10-Q/A"], "10-Q ", "2024-01-01", None))]
    _, out = _events(spark, rows)
    r = out.collect()[0]
    assert r["filing_url"] == "https://filings.example.org/Archives/data/1000009/000100000924000119/alp-1.htm"
    assert (r["cik"], r["company_name"], r["ticker"], r["filing_type"]) == ("1000009", "Alpha Corp ", "ALP", "10-Q/A")
    assert r["period_of_report"] is None and r["source"] == "search_api"


def test_company_page_when_document_missing_or_empty(spark):
    rows = [
        ("0001000009-24-000200:a.htm", ([], "8-K", "2024-01-01", "")),        # listed with an empty document
        ("0001000009-24-000999:b.htm", ([], "8-K", "2024-01-01", "")),        # not listed yet
        ("0001000002-24-000001:c.htm", ([], "10-K", "2024-01-01", "")),       # document list too short
    ]
    _, out = _events(spark, rows)
    urls = sorted(r["filing_url"] for r in out.collect())
    page = "https://filings.example.org/cgi-bin/browse?action=getcompany&CIK={}&type={}&dateb=&owner=include&count=1"
    assert urls == sorted([page.format("1000009", "8-K"), page.format("1000009", "8-K"), page.format("1000002", "10-K")])
    tickers = {r["cik"]: r["ticker"] for r in out.collect()}
    assert tickers["1000002"] == ""


def test_unknown_company_and_bad_ids(spark):
    rows = [
        ("0000555555-24-000001:x.htm", ([], "8-K", "2024-01-01", None)),
        ("0001000009-24-000119", ([], "8-K", "2024-01-01", None)),
        ("", ([], "8-K", "2024-01-01", None)),
        ("12AB-24-1:x.htm", ([], "8-K", "2024-01-01", None)),
    ]
    _, out = _events(spark, rows)
    got = sorted((r["cik"], r["company_name"], r["filing_url"][:40]) for r in out.collect())
    assert got[0] == ("", "", "")
    assert got[1] == ("", "", "")
    assert ("", "", "https://filings.example.org/cgi-bin/brow") in got
    assert ("555555", "", "https://filings.example.org/cgi-bin/brow") in got
    assert out.select("ingestion_id").distinct().count() == 4


def test_messages_round_trip(spark):
    rows = [("0001000009-24-000119:ex31.htm", (["10-Q"], "10-Q", "2024-01-01", None)),
            ("0001000002-24-000001:c.htm", ([], "10-K", "2024-01-01", "2023-12-31"))]
    _, events = _events(spark, rows)
    msgs = E.event_messages(events).collect()
    keys = sorted(m["message_key"] for m in msgs)
    assert keys == ["ALP", "UNKNOWN"]
    for m in msgs:
        decoded = json.loads(m["value"])
        assert list(decoded) == E.EVENT_FIELDS
    parts = E.event_messages(events.unionByName(events)).groupBy("message_key").agg(F.count_distinct("partition").alias("p"))
    assert all(r["p"] == 1 for r in parts.collect())


def test_decode_broken_and_escaped_messages(spark):
    good = json.dumps({"ingestion_id": "i1", "company_name": "Société", "cik": None}).encode()
    raw = json.dumps({"ingestion_id": "i2", "company_name": "Société"}, ensure_ascii=False).encode()
    cut = good[:20]
    rows = [(b"K", good, "t", 0, 1, TS), (b"K", raw, "t", 0, 2, TS), (b"K", cut, "t", 0, 3, TS), (b"K", None, "t", 0, 4, TS)]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    out = {r["kafka_offset"]: r for r in E.parse_messages(msgs).collect()}
    assert out[1]["parse_ok"] and out[1]["company_name"] == out[2]["company_name"] == "Société"
    assert out[1]["cik"] is None and out[1]["ticker"] is None
    assert not out[3]["parse_ok"] and out[3]["ingestion_id"] is None
    assert not out[4]["parse_ok"] and out[4]["message_key"] == "K"


def test_raw_rows_deduplicate_and_take_latest_fetch(spark):
    value = json.dumps({"ingestion_id": "i1", "filing_url": "u1"}).encode()
    msgs = spark.createDataFrame(
        [(b"K", value, "t", 0, 7, TS), (b"K", value, "t", 0, 7, TS)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    docs = spark.createDataFrame(
        [("u1", "old", "text/html", TS), ("u1", "new", "text/html", TS + dt.timedelta(days=1))],
        "filing_url string, raw_payload string, content_type string, fetched_at timestamp",
    )
    rows = E.raw_filings(msgs, docs, F.lit("0"), F.lit(TS)).collect()
    assert len(rows) == 1 and rows[0]["raw_payload"] == "new" and rows[0]["fetch_success"]


def test_text_behind_the_object_breaks_a_message(spark):
    good = '{"ingestion_id": "i1"}'
    values = [good, f"{good} trailing", good + good, f"{good},{good}", f" {good} ", f"[{good}]"]
    rows = [(b"K", v.encode(), "t", 0, i, TS) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert {r["kafka_offset"] for r in E.parse_messages(msgs).where("parse_ok").collect()} == {0, 4}


def test_first_listing_wins_with_and_without_dashes(spark):
    listed = {"recent": {"accessionNumber": ["000100000924000119", "0001000009-24-000119"], "primaryDocument": ["first.htm", "second.htm"]}}
    directory = spark.createDataFrame([("1000009", "Alpha", ["ALP"], listed)], DIR_SCHEMA)
    hits = _hits(spark, [("0001000009-24-000119:x.htm", ([], "8-K", "2024-01-01", None))])
    assert E.hits_to_events(hits, directory, F.lit(TS).cast("timestamp")).first()["filing_url"].endswith("/first.htm")
