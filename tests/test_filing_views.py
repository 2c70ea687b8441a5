"""Filing dashboard views against brute-force pandas versions over the enriched layer."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from riskloom.config import RunContext
from riskloom.plans import filings_marts as M
from riskloom.plans.filings import FilingsJob

AS_OF = pd.Timestamp(RunContext().filings_as_of)


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    e = FilingsJob(spark, sf001).enriched.toPandas()
    e["d"] = pd.to_datetime(e["filed_date"], format="%Y-%m-%d", errors="coerce")
    return e


def _close(a, b, tol=1e-9):
    if a is None or pd.isna(a):
        return b is None or pd.isna(b)
    return b is not None and not pd.isna(b) and abs(a - b) <= tol


def test_company_mean_over_previous_ninety_days(spark, sf001, enriched):
    got = M.sentiment_delta_90d(spark, sf001).toPandas().set_index("filing_id")
    for _, r in enriched.iterrows():
        if pd.isna(r.d) or r.cik is None:
            expected = None
        else:
            prior = enriched[(enriched.cik == r.cik) & (enriched.d >= r.d - pd.Timedelta(days=90))
                             & (enriched.d <= r.d - pd.Timedelta(days=1))]
            expected = prior.sentiment_score.mean() if len(prior) else None
        row = got.loc[r.filing_id]
        assert _close(row.company_mean_90d, expected)
        assert bool(row.sentiment_drop) == (expected is not None and r.sentiment_score - expected <= -0.40)


def test_rolling_mean_counts_rows(spark, sf001, enriched):
    got = M.sentiment_trend(spark, sf001).toPandas()
    kept = enriched[(enriched.d >= AS_OF - pd.Timedelta(days=90)) & enriched.ticker.notna() & (enriched.ticker != "")]
    kept = kept.sort_values(["ticker", "d", "filing_id"])
    kept["roll"] = kept.groupby("ticker")["sentiment_score"].transform(lambda s: s.rolling(7, min_periods=1).mean()).round(4)
    assert len(got) == len(kept)
    got_rows = sorted(zip(got.ticker, got.filed_date.astype(str), got.sentiment_score.round(4),
                          got.rolling_7day_avg_sentiment.round(4)))
    exp_rows = sorted(zip(kept.ticker, kept.d.dt.date.astype(str), kept.sentiment_score.round(4), kept.roll))
    assert [r[:3] for r in got_rows] == [r[:3] for r in exp_rows]
    assert [r[3] for r in got_rows] == pytest.approx([r[3] for r in exp_rows], abs=1e-4)


def test_volume_by_day(spark, sf001, enriched):
    got = M.filing_volume_by_day(spark, sf001).toPandas()
    recent = enriched[enriched.d >= AS_OF - pd.Timedelta(days=30)]
    exp = recent.groupby(["d", "filing_type"]).size()
    assert len(got) == len(exp)
    assert got.filing_count.sum() == len(recent)
    per_day = recent.groupby("d").size()
    for _, r in got.iterrows():
        assert r.total_filings_that_day == per_day[pd.Timestamp(r.filed_date)]


def test_sentiment_share_sums_to_hundred(spark, sf001):
    got = M.sentiment_share(spark, sf001).toPandas()
    assert abs(got.percentage.sum() - 100.0) < 0.05
    assert set(got.sentiment_label) <= {"positive", "negative", "neutral"}


def test_company_rollup_windows(spark, sf001, enriched):
    got = M.company_risk_rollup(spark, sf001).toPandas().set_index("cik")
    upto = enriched[enriched.d <= AS_OF]
    assert set(got.index) == set(upto.cik.dropna())
    for cik, g in upto.groupby("cik"):
        w30 = g[g.d > AS_OF - pd.Timedelta(days=30)]
        row = got.loc[cik]
        assert row.filings_count_30d == len(w30)
        assert row.total_alerts_30d == int(w30.alert_triggered.sum())
        assert _close(row.avg_sentiment_30d, w30.sentiment_score.mean() if len(w30) else None)
        assert row.last_filing_date == g.d.max().date()
        assert row.summary_date == dt.date(2024, 6, 30)


def test_alert_panel_holds_every_flagged_filing(spark, sf001, enriched):
    got = M.filing_alert_panel(spark, sf001).toPandas()
    assert len(got) == int(enriched.alert_triggered.sum())
    assert (got.anomaly_count > 0).sum() == int((enriched.anomaly_count > 0).sum())
