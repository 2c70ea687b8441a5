"""Replay of the filings topic: where it begins, how it resumes, and what it adds to the raw filings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.sinks.documents import DocumentStore
from riskloom.sinks.lake import Lake
from riskloom.streaming import raw_filings as S, replay as P

START = dt.datetime(2024, 4, 1)
DOCUMENTS = "filing_url string, raw_payload string, content_type string, fetched_at timestamp"


@pytest.fixture()
def topic(spark, scratch_dir):
    """A made-up topic in four files: partition 0 with a late message, 1 with a broken and a repeated one, 2 all too early."""
    day = lambda n: START + dt.timedelta(days=n)
    rows = [(0, 10, day(-2)), (0, 11, day(0)), (0, 12, day(-5)), (0, 13, day(3)), (1, 5, day(-1)), (1, 6, day(1)), (1, 7, day(2)), (1, 7, day(2)), (2, 1, day(-9))]
    for i in range(4):
        part = [(b"KEY", None if o == 6 else b'{"ticker": "KEY"}', "t", p, o, t) for p, o, t in rows[i::4]]
        spark.createDataFrame(part, S.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/topic")
    return f"{scratch_dir}/topic"


WANTED = [(0, 11), (0, 12), (0, 13), (1, 6), (1, 7)]


def positions(table):
    return sorted((r[0], r[1]) for r in table.select("kafka_partition", "kafka_offset").collect())


def test_replay_begins_at_an_offset_and_adds_missing_positions(spark, topic, scratch_dir):
    lake, documents = Lake(spark, scratch_dir + "/lake"), spark.createDataFrame([], DOCUMENTS)
    early = spark.read.parquet(topic).where("offset in (5, 11, 12)").coalesce(1)
    early.write.parquet(scratch_dir + "/early")
    S.land_topic(spark, S.topic_stream(spark, scratch_dir + "/early"), documents, lake, scratch_dir + "/ck")
    got = P.replay(P.landed_messages_from(spark, topic, START), documents, lake, P.replay_table(START, "landed"))
    assert positions(got) == WANTED and got.where("value is null").count() == 1
    assert {r.message_key for r in got.collect()} == {"KEY"}
    assert positions(lake.read(S.RAW_TABLE)) == sorted([(1, 5), *WANTED])


def test_a_stopped_replay_goes_on_where_it_was(spark, topic, scratch_dir, monkeypatch):
    lake, documents, name = Lake(spark, scratch_dir + "/lake"), spark.createDataFrame([], DOCUMENTS), P.replay_table(START, "landed")
    stream = lambda: P.landed_messages_from(spark, topic, START, files_per_batch=1)
    written, landing = [], P.batch_writer

    def stopping(*args):
        land = landing(*args)

        def write(batch, number):
            if len(written) == 2:
                raise OSError("stopped for this test")
            written.append(number)
            land(batch, number)
        return write

    with monkeypatch.context() as patched:
        patched.setattr(P, "batch_writer", stopping)
        with pytest.raises(Exception, match="stopped for this test"):
            P.replay(stream(), documents, lake, name)
    kept = set(lake.read(S.RAW_TABLE).inputFiles())
    assert kept and positions(lake.read(S.RAW_TABLE)) != WANTED
    assert positions(P.replay(stream(), documents, lake, name)) == WANTED
    assert positions(lake.read(S.RAW_TABLE)) == WANTED and kept < set(lake.read(S.RAW_TABLE).inputFiles())


def test_a_replay_after_the_last_message_is_empty(spark, topic, scratch_dir):
    late = START + dt.timedelta(days=100)
    got = P.replay(P.landed_messages_from(spark, topic, late), spark.createDataFrame([], DOCUMENTS), Lake(spark, scratch_dir + "/lake"), "replay/late")
    assert got.columns == list(P.REPLAY_COLUMNS) and got.isEmpty()


def test_the_broker_looks_up_the_start(spark):
    options = P.broker_options("one:9092,two:9092", "filings", START)
    assert options["startingTimestamp"] == "1711929600000" and options["startingOffsetsByTimestampStrategy"] == "latest"
    assert options["subscribe"] == "filings" and P.broker_options("one:9092", "filings")["startingOffsets"] == "earliest"
    assert P.broker_options("x", "y", dt.datetime(2024, 4, 1, 2, tzinfo=dt.timezone(dt.timedelta(hours=2)))) == P.broker_options("x", "y", START)


def test_landed_offsets_are_noted_as_ranges(spark):
    rows = spark.createDataFrame([(0, o) for o in (3, 4, 5, 9, 11, 12)] + [(1, 4)], "kafka_partition int, kafka_offset long")
    assert sorted(map(tuple, S.offset_ranges(rows).collect())) == [(0, 3, 5), (0, 9, 9), (0, 11, 12), (1, 4, 4)]


def test_documents_are_looked_up_on_their_shelves(spark, scratch_dir):
    at = lambda hour: dt.datetime(2024, 4, 1, hour)
    store = DocumentStore(Lake(spark, scratch_dir), shelves=8)
    addresses = lambda *urls: spark.createDataFrame([(u,) for u in urls], "filing_url string")
    assert store.lookup(addresses("u/1")).isEmpty()
    fetches = [(f"u/{i}", f"text {i}", "t", at(1)) for i in range(50)]
    store.add(spark.createDataFrame(fetches, DOCUMENTS))
    store.add(spark.createDataFrame(fetches + [("u/1", "newer", "t", at(2)), ("u/99", None, "t", at(2))], DOCUMENTS))
    store.add(spark.createDataFrame(fetches, DOCUMENTS))
    assert store.lake.read(store.TABLE).count() == 52
    found = store.lookup(addresses("u/1", "u/7", "u/99", "elsewhere", None, "u/7"))
    assert {r.filing_url: r.raw_payload for r in found.collect()} == {"u/1": "newer", "u/7": "text 7", "u/99": None}
    one = store.lookup(addresses("u/7"))
    assert "PartitionFilters: [" in one._jdf.queryExecution().toString() and one.count() == 1
