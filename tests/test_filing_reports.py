"""Filing reports and layer jobs against the enriched rows they summarise, worked out in pandas."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.config import RunContext
from riskloom.plans import claims_audits, filings, filings_marts as M, filings_ops
from riskloom.plans.claims import ClaimsJob
from riskloom.plans.filings import FilingsJob
from riskloom.sinks.lake import Lake

RANK = {"critical": 1, "high": 2, "medium": 3, "low": 4}
AS_OF = pd.Timestamp(RunContext().filings_as_of)


@pytest.fixture(scope="module")
def job(spark, sf001):
    return FilingsJob(spark, sf001)


@pytest.fixture(scope="module")
def enriched(job):
    e = job.enriched.toPandas()
    e["d"] = pd.to_datetime(e["filed_date"], format="%Y-%m-%d", errors="coerce")
    return e


@pytest.fixture(autouse=True)
def one_run(monkeypatch, job):
    """Reports of this module read the layers of one run."""
    for module in (M, filings, filings_ops):
        monkeypatch.setattr(module, "FilingsJob", lambda *_: job)


def test_live_feed_has_the_newest_filings(spark, sf001, enriched):
    got = M.filing_live_feed(spark, sf001).toPandas()
    first = enriched.sort_values(["d", "filing_id"], ascending=[False, True]).head(50)
    assert got.company_name.tolist() == first.company_name.tolist()
    assert got.alert_severity.tolist() == first.alert_severity.tolist()


def test_recent_alerts_are_a_week_old_at_most(spark, sf001, enriched):
    got = M.recent_alerts_feed(spark, sf001).toPandas()
    kept = enriched[enriched.alert_triggered & (enriched.d >= AS_OF - pd.Timedelta(days=7))]
    kept = kept.assign(r=kept.alert_severity.map(RANK).fillna(5)).sort_values(["d", "r", "filing_id"], ascending=[False, True, True])
    assert len(kept) and got.filing_id.tolist() == kept.filing_id.tolist()


def test_severity_tally(spark, sf001, enriched):
    got = M.filing_severity_tally(spark, sf001).toPandas().set_index("alert_severity")
    assert got.filings.to_dict() == enriched.groupby("alert_severity").size().to_dict()
    assert got.alerts.to_dict() == enriched.groupby("alert_severity").alert_triggered.sum().to_dict()


def test_company_summary_and_top_companies(spark, sf001, enriched):
    groups = enriched.assign(critical=enriched.alert_severity == "critical").groupby(["cik", "company_name", "ticker"], dropna=False)
    exact = groups.agg(n=("filing_id", "size"), mean=("sentiment_score", "mean"), alerts=("alert_triggered", "sum"), critical=("critical", "sum"))
    exact = exact.reset_index()
    got = filings.company_sentiment_summary(spark, sf001).toPandas()
    order = ["cik", "company_name", "ticker"]
    a, b = got.sort_values(order), exact.sort_values(order)
    assert a.total_filings.tolist() == b.n.tolist() and a.critical_alerts.tolist() == b.critical.tolist()
    assert a.avg_sentiment.tolist() == pytest.approx(b["mean"].tolist())
    top = M.top_risk_companies(spark, sf001).toPandas()
    best = exact.sort_values(["alerts", "critical", "cik"], ascending=[False, False, True]).head(25)
    assert top.total_alerts.tolist() == best.alerts.tolist() and top.critical_alerts.tolist() == best.critical.tolist()
    assert top.alert_rate_per_filing.tolist() == pytest.approx((best.alerts / best.n).round(4).tolist(), abs=1e-4)


def test_severity_with_sentiment_drop(spark, sf001, enriched):
    drop = M.sentiment_delta_90d(spark, sf001).toPandas().set_index("filing_id")
    got = M.delta_alert_severity(spark, sf001).toPandas().set_index("filing_id")
    assert len(got) == len(enriched)
    for r in enriched.itertuples():
        delta = drop.loc[r.filing_id, "sentiment_delta"]
        flags = [*r.anomaly_flags, *(["sentiment_drop"] if delta <= -0.4 else [])]
        n = len(flags)
        expected = ("critical" if "going_concern" in flags or n >= 3 else "high" if n == 2 or delta <= -0.4
                    else "medium" if n == 1 or delta <= -0.2 else "low" if r.sentiment_label == "negative" else "none")
        assert (got.loc[r.filing_id, "alert_severity"], list(got.loc[r.filing_id, "anomaly_flags"])) == (expected, flags)


def test_lineage_leads_to_one_message_each(spark, sf001, job, enriched):
    got = filings_ops.filing_lineage(spark, sf001).toPandas()
    assert sorted(got.filing_id) == sorted(enriched.filing_id)
    assert not got.duplicated(["kafka_partition", "kafka_offset"]).any()
    raw = job.raw.select("kafka_partition", "kafka_offset", "filing_url").toPandas()
    assert len(got.merge(raw, on=["kafka_partition", "kafka_offset", "filing_url"])) == got.filing_url.notna().sum()


def test_accountability_adds_up(spark, sf001, job):
    got = filings_ops.filing_accountability(spark, sf001).toPandas()
    hits = spark.read.parquet(f"{sf001}/search_hits.parquet").where("substring_index(_id, ':', 1) <> ''").count()
    named = job.raw.where(F.col("filing_url").rlike("/Archives/data/[^/]*/[^/]+/")).count()
    assert got.accession.is_unique and got.hits.sum() == hits and got.events.sum() == named
    assert (got[got.events == 0].outcome == "unlinked").all() and (got[got.outcome == "complete"].fetched_events > 0).all()


def test_rolling_mean_goes_on_across_blocks(spark):
    rows = [("A", i // 3, i, float(i * i % 17)) for i in range(40)] + [("B", 0, 0, 2.0)]
    frame = spark.createDataFrame(rows, "key string, day int, tie int, value double")
    got = M.rolling_mean_of_last_rows(frame, "key", "day", "tie", "value", block=8).toPandas().sort_values(["key", "tie"])
    exact = got.groupby("key").value.transform(lambda s: s.rolling(7, min_periods=1).mean())
    assert len(got) == 41 and got._rolling.tolist() == pytest.approx(exact.tolist())


def test_strict_dates_stop_the_claims_job(spark, sf001):
    with pytest.raises(ValueError, match="real yyyy-MM-dd"):
        ClaimsJob(spark, sf001, strict_dates=True).clean_claims


def test_claims_during_other_stay(spark, sf001):
    got = claims_audits.claims_during_other_stay(spark, sf001).toPandas()
    stays = spark.read.parquet(f"{sf001}/inpatient_claims.parquet").select("BeneID", "Provider", "AdmissionDt", "DischargeDt").toPandas()
    for c in ("AdmissionDt", "DischargeDt"):
        stays[c] = pd.to_datetime(stays[c].where(stays[c].str.fullmatch(r"\d{4}-\d\d-\d\d", na=False)), format="%Y-%m-%d", errors="coerce")
    clean = ClaimsJob(spark, sf001).clean_claims.select("claim_id", "provider_id", "beneficiary_id", "claim_start_date").toPandas()
    clean["row"] = range(len(clean))
    both = clean.merge(stays, left_on="beneficiary_id", right_on="BeneID")
    start = pd.to_datetime(both.claim_start_date)
    both = both[(start > both.AdmissionDt) & (start < both.DischargeDt) & (both.Provider != both.provider_id)]
    exact = both.groupby(["row", "claim_id"]).Provider.nunique().reset_index()
    assert sorted(zip(got.claim_id, got.other_providers)) == sorted(zip(exact.claim_id, exact.Provider))


def test_export_files_are_evenly_filled(spark, sf001):
    got = claims_audits.claims_file_layout(spark, sf001, files=5).toPandas()
    total = sum(spark.read.parquet(f"{sf001}/{t}_claims.parquet").count() for t in ("inpatient", "outpatient"))
    assert got.file_number.tolist() == [1, 2, 3, 4, 5] and got.row_count.sum() == total
    assert (got.row_count - total / 5).abs().max() <= 50


def test_retention_removes_only_old_rows(spark, sf001):
    now = dt.datetime.now()
    after = lambda days: {r.layer: r for r in filings_ops.filing_retention_cut(spark, sf001, as_of=now + dt.timedelta(days=days)).collect()}
    early = after(100)
    assert early["quarantine"].rows_after == 0 and early["quarantine"].rows_before > 0
    assert all(early[layer].rows_removed == 0 for layer in ("raw", "parsed", "enriched"))


def test_files_of_kept_runs_stay(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    for run in range(3):
        lake.put(spark.range(10 * run, 10 * run + 10), "layer", run)
    files = lambda: set(lake.read("layer").inputFiles())
    before = files()
    lake.revise(lake.read("layer").where("id >= 15"), "layer", lake.read("layer").where("id < 15"))
    assert sorted(r.id for r in lake.read("layer").collect()) == list(range(15, 30))
    assert {f for f in before if "run=2" in f} < files() and not {f for f in before if "run=2" not in f} & files()
