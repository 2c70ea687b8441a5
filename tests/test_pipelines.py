"""Laws of the whole jobs over the delivered tables: row accounting, replay safety, reruns, layouts."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.plans import claims, filings, filings_ops
from riskloom.plans.claims import ClaimsJob
from riskloom.plans.filings import FilingsJob
from riskloom.sinks.lake import Lake
from riskloom.streaming import raw_filings as S


def test_claims_layers_keep_every_row(spark, sf001):
    rows = {r["layer"]: r for r in claims.claims_layer_counts(spark, sf001).collect()}
    assert not any(r["dropped"] for r in rows.values())
    assert rows["clean_claims"]["rows"] == rows["raw_inpatient"]["rows"] + rows["raw_outpatient"]["rows"]


def test_alert_laws(spark, sf001):
    job = ClaimsJob(spark, sf001)
    alerts = job.alerts.toPandas()
    assert sorted(alerts["priority_rank"]) == list(range(1, len(alerts) + 1))
    ordered = alerts.sort_values("priority_rank")
    assert (ordered["risk_score"].diff().dropna() <= 0).all()
    flagged = {r["provider_id"] for r in job.flags.where("anomaly_count >= 2").collect()}
    assert flagged <= set(alerts["provider_id"])
    queue = job.work_queue.toPandas()
    assert dict(zip(queue["provider_id"], queue["queue_id"])) == dict(zip(alerts["provider_id"], alerts["alert_id"]))


def test_alert_ids_stable_across_reruns(spark, sf001, scratch_dir):
    a = ClaimsJob(spark, sf001, lake=Lake(spark, scratch_dir + "/a")).alerts.select("provider_id", "alert_id").collect()
    b = ClaimsJob(spark, sf001, lake=Lake(spark, scratch_dir + "/b")).alerts.select("provider_id", "alert_id").collect()
    assert sorted(a) == sorted(b)


def test_model_beats_chance(spark, sf001):
    r = ClaimsJob(spark, sf001).risk_scores.select("roc_auc").first()
    assert r["roc_auc"] > 0.6


def test_parsed_plus_quarantine_equals_raw(spark, sf001):
    job = FilingsJob(spark, sf001)
    raw = job.raw.count()
    assert job.parsed.count() + job.quarantine.count() == raw
    assert raw == job.source("filing_events").select("partition", "offset").distinct().count()
    assert job.enriched.count() == job.parsed.count()
    ids = job.parsed.select("filing_id")
    assert ids.distinct().count() == ids.count()


def test_stream_replay_and_restart_write_no_row_twice(spark, sf001, scratch_dir):
    lake = Lake(spark, scratch_dir + "/lake")
    docs = FilingsJob(spark, sf001).source("filing_documents")
    topic = S.topic_stream(spark, f"{sf001}/filing_events.parquet")
    first = S.land_topic(spark, topic, docs, lake, scratch_dir + "/ck1").count()
    again = S.land_topic(spark, topic, docs, lake, scratch_dir + "/ck1").count()
    restarted = S.land_topic(spark, topic, docs, lake, scratch_dir + "/ck2")
    expected = FilingsJob(spark, sf001).source("filing_events").select("partition", "offset").distinct().count()
    assert first == again == expected
    assert restarted.count() == expected
    stored = lake.read(S.RAW_TABLE)
    assert stored.count() == expected


def test_whole_raw_rows_are_compared_only_if_a_position_landed_twice(spark, scratch_dir):
    lake = Lake(spark, scratch_dir + "/lake")
    rows = spark.range(20).selectExpr("0 AS kafka_partition", "id AS kafka_offset", "concat('text ', id) AS raw_payload")
    rows.write.parquet(lake.path(f"{S.RAW_TABLE}/query=a/batch=0"))
    once = S.read_raw(lake)
    assert once.count() == 20
    assert "Aggregate" not in once._jdf.queryExecution().optimizedPlan().toString()
    rows.where("kafka_offset < 5").write.parquet(lake.path(f"{S.RAW_TABLE}/query=b/batch=0"))
    assert sorted(r.kafka_offset for r in S.read_raw(lake).collect()) == list(range(20))


def test_incremental_runs_add_nothing_on_unchanged_input(spark, sf001, scratch_dir):
    lake = Lake(spark, scratch_dir + "/inc")
    inc = FilingsJob(spark, sf001, lake=lake)
    raw = FilingsJob(spark, sf001).raw
    first = inc.process(raw)
    second = inc.process(raw)
    assert first == raw.count() and second == 0
    parsed = lake.read("silver/parsed_filings")
    full = FilingsJob(spark, sf001).parsed
    assert parsed.count() == full.count()
    assert parsed.select("filing_id").subtract(full.select("filing_id")).count() == 0


def test_a_second_run_in_one_lake_adds_nothing(spark, sf001, scratch_dir):
    counts = lambda: {r.layer: r.row_count for r in FilingsJob(spark, sf001, lake=Lake(spark, scratch_dir + "/lake")).run().collect()}
    first = counts()
    assert min(first.values()) > 0 and counts() == first


def test_a_second_run_takes_in_what_came_since(spark, sf001, scratch_dir):
    lake, whole = Lake(spark, scratch_dir + "/lake"), FilingsJob(spark, sf001)
    job = FilingsJob(spark, sf001, lake=lake)
    job.__dict__["raw"] = whole.raw.where("kafka_offset % 3 = 0")
    early = job.enriched.count()
    later = FilingsJob(spark, sf001, lake=lake)
    assert 0 < early < later.enriched.count() == whole.enriched.count()
    assert later.enriched.select("filing_id").exceptAll(whole.enriched.select("filing_id")).isEmpty()


def test_partitioned_layout_reads_back(spark, sf001):
    counts = filings_ops.partitioned_filing_layout(spark, sf001)
    total = counts.agg(F.sum("row_count")).first()[0]
    assert total == FilingsJob(spark, sf001).parsed.count()


def test_schema_growth_old_rows_read_null(spark, sf001):
    table = filings_ops.raw_schema_growth(spark, sf001)
    old = table.where(F.col("batch_id") == "0")
    assert old.count() > 0 and old.where(F.col("message_key").isNotNull()).count() == 0
    assert table.where(F.col("batch_id") == "1").where(F.col("message_key").isNull()).count() == 0


def test_quarantine_retry_keeps_still_invalid(spark, sf001):
    retry = filings_ops.quarantine_retry_list(spark, sf001).collect()
    assert retry and all(r["retry_count"] == 2 for r in retry)
    assert len(retry) == filings.filing_quarantine(spark, sf001).count()


def test_approximate_distinct_counts_within_tolerance(spark, sf001):
    approx = {r["provider_id"]: r for r in claims.provider_distinct_counts_approx(spark, sf001).collect()}
    exact = {r["provider_id"]: r for r in claims.provider_features(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    cols = ["unique_patients", "unique_physicians", "distinct_diagnosis_codes", "distinct_procedure_codes"]
    good = 0
    for pid, e in exact.items():
        a = approx[pid]
        assert a["total_claims"] == e["total_claims"]
        ok = True
        for c in cols:
            err = abs(a[c] - e[c])
            assert err <= 0.15 * max(e[c], 1) + 1
            ok &= err <= 1 if e[c] < 20 else err <= 0.05 * e[c]
        good += ok
    assert good >= 0.95 * len(exact)


def test_polling_resumes_after_last_poll_time(spark, sf001, scratch_dir):
    hits = spark.read.parquet(f"{sf001}/search_hits.parquet")
    directory = spark.read.parquet(f"{sf001}/company_directory.parquet")
    mid = hits.selectExpr("percentile_approx(poll_timestamp, 0.5)").first()[0]
    folder = scratch_dir + "/delivery"
    directory.write.parquet(f"{folder}/company_directory.parquet")
    hits.where(F.col("poll_timestamp") <= mid).write.parquet(f"{folder}/search_hits.parquet")
    lake = Lake(spark, scratch_dir + "/lake")
    first = FilingsJob(spark, folder, lake=lake).publish_new_hits()
    hits.write.mode("overwrite").parquet(f"{folder}/search_hits.parquet")
    second = FilingsJob(spark, folder, lake=lake).publish_new_hits()
    third = FilingsJob(spark, folder, lake=lake).publish_new_hits()
    assert first > 0 and second > 0 and third == 0
    assert first + second == hits.count()
    assert lake.read(FilingsJob.EVENTS).count() == hits.count()
    assert lake.read(FilingsJob.TOPIC).count() == hits.count()


def test_late_hits_are_published(spark, sf001, scratch_dir):
    hits = spark.read.parquet(f"{sf001}/search_hits.parquet")
    newest = hits.selectExpr("max(poll_timestamp)").first()[0]
    folder, lake = scratch_dir + "/delivery", Lake(spark, scratch_dir + "/lake")
    spark.read.parquet(f"{sf001}/company_directory.parquet").write.parquet(f"{folder}/company_directory.parquet")
    hits.where(F.col("poll_timestamp") == newest).write.parquet(f"{folder}/search_hits.parquet")
    FilingsJob(spark, folder, lake=lake).publish_new_hits()
    hits.write.mode("overwrite").parquet(f"{folder}/search_hits.parquet")
    FilingsJob(spark, folder, lake=lake).publish_new_hits()
    assert lake.read(FilingsJob.EVENTS).count() == hits.count()


def test_a_new_checkpoint_keeps_earlier_messages(spark, sf001, scratch_dir):
    events = spark.read.parquet(f"{sf001}/filing_events.parquet")
    docs, lake = FilingsJob(spark, sf001).source("filing_documents"), Lake(spark, scratch_dir + "/lake")
    middle = events.selectExpr("percentile_approx(offset, 0.5)").first()[0]
    for name, part in (("a", events.where(F.col("offset") <= middle)), ("b", events.where(F.col("offset") > middle))):
        part.repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
        landed = S.land_topic(spark, S.topic_stream(spark, f"{scratch_dir}/{name}.parquet"), docs, lake, f"{scratch_dir}/ck-{name}")
    assert landed.count() == events.select("partition", "offset").distinct().count()


def test_a_run_that_stopped_before_its_last_write_is_repeated(spark, sf001, scratch_dir, monkeypatch):
    lake, raw = Lake(spark, scratch_dir + "/inc"), FilingsJob(spark, sf001).raw
    inc, put = FilingsJob(spark, sf001, lake=lake), Lake.put

    def failing(self, df, table, run):
        if table == inc.HANDLED:
            raise OSError("stopped for this test")
        put(self, df, table, run)

    with monkeypatch.context() as patched:
        patched.setattr(Lake, "put", failing)
        try:
            inc.process(raw)
        except OSError:
            pass
    assert inc.process(raw) == raw.count()
    ids = lake.read("silver/parsed_filings").select("filing_id")
    assert ids.count() == ids.distinct().count() == FilingsJob(spark, sf001).parsed.count()


def test_results_of_two_runs_can_be_joined(spark, sf001):
    features, flags = claims.provider_features(spark, sf001), claims.provider_rule_flags(spark, sf001)
    assert features.join(flags.select("provider_id"), "provider_id").count() == flags.count()


def test_parsed_filings_fill_the_quarantine_too(spark, sf001, scratch_dir):
    lake = Lake(spark, scratch_dir + "/lake")
    parsed = FilingsJob(spark, sf001, lake=lake).parsed
    assert parsed.count() == lake.read("silver/parsed_filings").count()
    assert lake.read("silver/quarantine").count() > 0
