"""Layouts of published tables, and changes to single rows of stored ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.plans import claims_audits
from riskloom.plans.filings import RAW_COLUMNS, FilingsJob
from riskloom.sinks.lake import Lake
from riskloom.streaming.raw_filings import RAW_TABLE


def test_no_two_files_share_a_provider(spark, sf001):
    files = claims_audits.scored_tables_by_provider(spark, sf001).toPandas()
    for _, own in files.groupby("table_name"):
        own = own.sort_values("file_number")
        assert own.file_number.tolist() == list(range(1, len(own) + 1)) and len(own) <= 4
        assert (own.first_provider <= own.last_provider).all()
        assert (own.first_provider.iloc[1:].values > own.last_provider.iloc[:-1].values).all()
        assert own.row_count.sum() < 100 or len(own) > 1
    rows = files.groupby("table_name").row_count.sum()
    claims = spark.read.parquet(f"{sf001}/outpatient_claims.parquet").select("Provider").union(spark.read.parquet(f"{sf001}/inpatient_claims.parquet").select("Provider"))
    assert rows["provider_risk_scores"] == rows["peer_benchmark"] == claims.distinct().count()
    assert rows["fraud_alerts"] == rows["investigator_work_queue"] > 0


def test_clustered_table_reads_back_unchanged(spark, scratch_dir):
    rows = spark.createDataFrame([(f"P{i % 40}", i) for i in range(400)], "provider_id string, x int")
    stored = Lake(spark, scratch_dir).cluster(rows, "t", "provider_id", 5)
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 400
    files = stored.withColumn("file", F.input_file_name()).groupBy("provider_id").agg(F.count_distinct("file").alias("n"))
    assert files.where("n > 1").isEmpty() and len(stored.inputFiles()) > 1


def test_late_documents_reach_their_raw_rows(spark, scratch_dir):
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    event = lambda number, url, batch, payload: (
        f"i{number}", *[None] * 7, url, None, 0, number, payload, str(batch), at(8), payload is not None)
    rows = [(*event(*r), "q", r[2]) for r in [(1, "u/a", 0, None), (2, "u/b", 0, "early"), (3, "u/b", 1, "early"), (4, "u/none", 1, None), (5, None, 2, None)]]
    job = FilingsJob(spark, scratch_dir)
    stored = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        [*RAW_COLUMNS, "query", "batch"], [*["string"] * 10, "int", "long", "string", "string", "timestamp", "boolean", "string", "int"])))
    lake = job.lake
    lake.overwrite(stored, RAW_TABLE, partition_by=["query", "batch"])
    fetches = [("u/a", "first", "t", at(10)), ("u/a", "second", "t", at(12)), ("u/a", None, "t", at(9)), ("u/b", "newer", "t", at(11))]
    spark.createDataFrame(fetches, "filing_url string, raw_payload string, content_type string, fetched_at timestamp").write.parquet(f"{scratch_dir}/filing_documents.parquet")
    before = set(lake.read(RAW_TABLE).inputFiles())
    report = lambda: sorted((r.kafka_offset, r.recovered, r.fetched_at, r.wait_seconds) for r in job.retry_fetches().collect())
    assert report() == [(1, True, at(10), 7200), (4, False, None, None), (5, False, None, None)]
    payloads = {r.kafka_offset: (r.raw_payload, r.fetch_success) for r in lake.read(RAW_TABLE).collect()}
    assert payloads == {1: ("second", True), 2: ("early", True), 3: ("early", True), 4: (None, False), 5: (None, False)}
    after = set(lake.read(RAW_TABLE).inputFiles())
    assert {f for f in before if "batch=0" not in f} == {f for f in after if "batch=0" not in f}
    assert report() == [(4, False, None, None), (5, False, None, None)] and set(lake.read(RAW_TABLE).inputFiles()) == after


def test_late_documents_are_parsed_and_enriched(spark, sf001, scratch_dir):
    folder, lake = scratch_dir + "/delivery", Lake(spark, scratch_dir + "/lake")
    for name in ("filing_events", "search_hits", "company_directory"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    documents = spark.read.parquet(f"{sf001}/filing_documents.parquet")
    documents.where("hash(filing_url) % 3 = 0").write.parquet(f"{folder}/filing_documents.parquet")
    FilingsJob(spark, folder, lake=lake).run()
    measures = lambda job: sorted(map(str, job.enriched.select("filing_id", "word_count", "anomaly_flags", "sentiment_score").collect()))
    before, whole = measures(FilingsJob(spark, folder, lake=lake)), measures(FilingsJob(spark, sf001))
    documents.write.mode("overwrite").parquet(f"{folder}/filing_documents.parquet")
    FilingsJob(spark, folder, lake=lake).retry_fetches()
    assert before != whole and measures(FilingsJob(spark, folder, lake=lake)) == whole


def test_recovered_filings_leave_the_quarantine_once(spark, sf001, scratch_dir):
    lake = Lake(spark, scratch_dir)
    place = lambda r: (r.kafka_partition, r.kafka_offset)
    job = FilingsJob(spark, sf001, lake=lake)
    job.parsed
    before = [place(r) for r in lake.read(job.QUARANTINE).collect()]
    closed = job.close_recovered().collect()
    after = [place(r) for r in lake.read(job.QUARANTINE).collect()]
    assert closed and after and sorted(after + [place(r) for r in closed]) == sorted(before)
    assert {r.filing_id for r in closed} <= {r.filing_id for r in job.parsed.select("filing_id").collect()}
    assert FilingsJob(spark, sf001, lake=lake).close_recovered().isEmpty()
    assert sorted(place(r) for r in lake.read(job.QUARANTINE).collect()) == sorted(after)
