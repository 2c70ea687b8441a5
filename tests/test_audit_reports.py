"""Audit reports, feeds and case lists against plain pandas versions; and the split of a patient with very many claims."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators.claims import build_clean_claims
from riskloom.operators.sentiment import score_sentiment
from riskloom.plans import claims_audits, claims_marts, filings_marts, filings_ops
from riskloom.plans.claims import ClaimsJob
from riskloom.plans.filings import FilingsJob
from riskloom.sinks.lake import Lake
from riskloom.sources.tables import BENEFICIARY_COLUMNS, DIAGNOSIS_COLUMNS, INPATIENT_COLUMNS, OUTPATIENT_COLUMNS, PROCEDURE_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def clean(spark, folder):
    return ClaimsJob(spark, folder).clean_claims.toPandas()


def rows(df):
    return sorted((tuple(None if pd.isna(v) else round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_resubmitted_claims(spark, folder, clean):
    values = ["reimbursement_amount", "deductible_paid", "claim_start_date", "claim_end_date"]
    expected = []
    for provider, own in clean.groupby("provider_id"):
        found = []
        for _, claim in own.groupby("claim_id"):
            versions = {tuple(None if pd.isna(v) else v for v in r) for r in claim[values].itertuples(index=False)}
            if len(versions) > 1:
                a, b, c, d = (len({v[i] for v in versions}) > 1 for i in range(4))
                found.append((len(versions), a or b, c or d, max(v[0] for v in versions) - min(v[0] for v in versions)))
        if found:
            expected.append((provider, len(found), *(sum(f[i] for f in found) for i in range(3)), round(float(sum(f[3] for f in found)), 6)))
    assert rows(claims_audits.claims_resubmissions(spark, folder)) == sorted(expected, key=str) and expected


def test_daily_load_of_physicians(spark, folder, clean):
    own = clean[clean.claim_start_date.notna() & ~clean.attending_physician.isin(["UNKNOWN", "NA"])]
    expected = []
    for physician, claims in own.groupby("attending_physician"):
        days = claims.groupby("claim_start_date").beneficiary_id.nunique().sort_index()
        expected.append((physician, len(days), round(float(days.mean()), 6), days.idxmax(), days.max(), (days > 3).sum(), claims.provider_id.nunique()))
    assert rows(claims_audits.physician_daily_load(spark, folder, limit=3)) == sorted(expected, key=str)


def test_main_procedure_of_providers(spark, folder):
    claims = pd.concat([spark.read.parquet(f"{folder}/{t}_claims.parquet").toPandas() for t in ("inpatient", "outpatient")])
    codes = lambda row, columns: {row[c] for c in columns if row[c] is not None and row[c] not in ("NA", "") and not pd.isna(row[c])}
    patients, billed, diagnoses = {}, {}, {}
    for row in claims.to_dict("records"):
        provider = row["Provider"]
        patients.setdefault(provider, set()).add(row["BeneID"])
        for p in codes(row, PROCEDURE_COLUMNS):
            billed.setdefault(provider, {}).setdefault(p, set()).add(row["BeneID"])
            diagnoses.setdefault((provider, p), set()).update(codes(row, DIAGNOSIS_COLUMNS))
    expected = []
    for provider, own in billed.items():
        n, code = min((-len(who), p) for p, who in own.items())
        expected.append((provider, code, -n, len(patients[provider]), round(-n / len(patients[provider]), 6), len(diagnoses[provider, code])))
    assert rows(claims_audits.provider_main_procedure(spark, folder)) == sorted(expected, key=str)


def test_filings_reported_by_several_events(spark, folder):
    found = {}
    events = spark.read.parquet(f"{folder}/filing_events.parquet").dropDuplicates(["partition", "offset"])
    for row in events.collect():
        try:
            event = json.loads(bytes(row.value).decode())
            where = re.search("/Archives/data/[^/]*/([^/]+)/", event.get("filing_url") or "")
        except (TypeError, ValueError):
            continue
        if where:
            found.setdefault(where[1].replace("-", ""), []).append((event.get("ingestion_id"), row.timestamp))
    expected = [(a, len({i for i, _ in own} - {None}), len(own), min(t for _, t in own), max(t for _, t in own))
                for a, own in found.items() if len({i for i, _ in own} - {None}) > 1]
    assert rows(filings_ops.filing_duplicate_events(spark, folder)) == sorted(expected, key=str) and expected


def test_feed_of_the_last_day(spark, folder, monkeypatch):
    job = FilingsJob(spark, folder)
    monkeypatch.setattr(filings_marts, "FilingsJob", lambda *_: job)
    enriched = job.enriched.toPandas()
    filed = pd.to_datetime(enriched.filed_date.where(enriched.filed_date.str.fullmatch(r"\d{4}-\d\d-\d\d", na=False)), format="%Y-%m-%d", errors="coerce")
    now = dt.datetime(2024, 3, 15, 6, tzinfo=dt.timezone.utc)
    feeds = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        feeds.append(filings_marts.filing_feed_24h(spark, folder, as_of=now).toPandas())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    wanted = enriched[filed >= pd.Timestamp("2024-03-15")]
    for feed in feeds:
        assert len(feed) == len(wanted) > 0 and feed.filed_date.is_monotonic_decreasing
        assert sorted(feed.company_name.dropna()) == sorted(wanted.company_name.dropna())


def test_open_cases_come_by_severity(spark, folder, monkeypatch):
    job = ClaimsJob(spark, folder)
    queue = job.work_queue.withColumn("status", F.when(F.col("priority_rank") % 4 == 0, "closed").otherwise("open"))
    job.__dict__["work_queue"] = queue
    monkeypatch.setattr(claims_marts, "ClaimsJob", lambda *_: job)
    place = {"critical": 0, "high": 1, "medium": 2}
    expected = sorted((place.get(r.alert_severity, 3), r.priority_rank, r.queue_id) for r in queue.collect() if r.status == "open")
    assert [r.queue_id for r in claims_marts.open_cases(spark, folder).collect()] == [q for *_, q in expected]


def test_long_texts_are_scored_to_their_end(spark, folder, monkeypatch):
    job = FilingsJob(spark, folder)
    monkeypatch.setattr(filings_marts, "FilingsJob", lambda *_: job)
    got = filings_marts.long_document_sentiment(spark, folder).toPandas()
    lengths = job.parsed.select("ingestion_id", F.coalesce(F.length("raw_text"), F.lit(0)).alias("n")).toPandas()
    assert sorted(zip(got.ingestion_id, got.chunks)) == sorted(zip(lengths.ingestion_id, -(-lengths.n // 1000)))
    assert got.sentiment_score.between(0, 1).all() and set(got[got.chunks == 0].sentiment_score) <= {0.5}


def test_one_failing_text_stays_neutral_alone(spark):
    def scorer(texts):
        if texts.str.contains("broken").any():
            raise ValueError("made up for this test")
        return pd.DataFrame({"label": ["POSITIVE"] * len(texts), "score": [0.91] * len(texts)})

    docs = spark.createDataFrame([(i, "broken" if i == 3 else "fine") for i in range(8)], "id int, t string").coalesce(1)
    got = {r.id: (r.sentiment_label, r.sentiment_score) for r in score_sentiment(docs, "t", scorer).collect()}
    assert got == {i: ("neutral", 0.5) if i == 3 else ("positive", 0.91) for i in range(8)}


def test_claims_of_a_hot_patient_are_split_over_tasks(spark, scratch_dir):
    patient = lambda i: F.when(i % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("B"), i.cast("string")))
    fill = lambda columns, key: [key.alias(c) if c == "BeneID" else F.lit("2024-01-01").alias(c) for c in columns]
    claims = lambda n, columns: spark.range(0, n, 1, 8).select(*fill(columns, patient(F.col("id"))))
    people = spark.range(3000).select(*fill(BENEFICIARY_COLUMNS, patient(F.col("id"))))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        lake = Lake(spark, scratch_dir)
        joined = build_clean_claims(claims(300, INPATIENT_COLUMNS), claims(9000, OUTPATIENT_COLUMNS), people, dt.date(2025, 1, 1),
                                    materialize=lambda p: lake.checkpoint(p, "patients"))
        assert len(joined.collect()) == 9300
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
