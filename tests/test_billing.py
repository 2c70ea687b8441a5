"""Case mix, billing spikes, rule thresholds and claims deliveries against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from riskloom.operators.billing import best_thresholds, billing_spikes, case_mix
from riskloom.operators.rules import apply_rule_flags
from riskloom.plans import claims_audits, claims_delivery
from riskloom.plans.claims import ClaimsJob
from riskloom.plans.claims_delivery import AlertHistory, ClaimsStore, flag_names
from riskloom.sinks.lake import Lake

CLAIMS = "provider_id string, claim_type string, primary_diagnosis_code string, reimbursement_amount double, claim_start_date date"


@pytest.fixture(scope="module")
def claims():
    """Made-up claims of a few providers over three years; one bills the same every month, one far more than all others."""
    rng, day = random.Random(5), dt.date(2022, 1, 1)
    rows = [(rng.choice("ABCDE"), rng.choice(["in", "out"]), rng.choice(["d1", "d2", "d3", "NA", "", None]), rng.choice([10.5, 200.0, 0.1, 3000.0]),
             rng.choice([None, day + dt.timedelta(days=rng.randrange(1000))])) for _ in range(600)]
    rows += [("S", "out", "d1", 0.1, dt.date(2022 + m // 12, m % 12 + 1, 3)) for m in range(30)]
    rows += [("H", "out", "d2", 1e15 + 1, dt.date(2023, 5, 1)), ("H", "out", "only", 7.0, dt.date(2023, 5, 1)), ("A", "in", "d1", 90_000.0, dt.date(2024, 8, 1))]
    return rows


def test_case_mix_leaves_out_own_amounts(spark, claims):
    expected = []
    for provider in sorted({c[0] for c in claims}):
        n = paid = due = 0
        for p, kind, code, amount, _ in claims:
            others = [c[3] for c in claims if c[0] != provider and c[1:3] == (kind, code)]
            if p == provider and code not in (None, "", "NA") and others:
                n, paid, due = n + 1, paid + amount, due + sum(others) / len(others)
        if n:
            expected.append((provider, n, pytest.approx(paid), pytest.approx(due, rel=1e-12), pytest.approx(paid / due)))
    assert sorted(map(tuple, case_mix(spark.createDataFrame(claims, CLAIMS)).collect())) == expected


def test_spikes_stand_out_from_all_months_before(spark, claims):
    expected = []
    for provider in {c[0] for c in claims}:
        own = {}
        for p, _, _, amount, day in claims:
            if p == provider and day:
                own.setdefault(day.year * 12 + day.month - 1, []).append(amount)
        for month in own:
            past = [sum(own.get(m, [0.0])) for m in range(min(own), month)]
            if len(past) >= 6 and sum(own[month]) > statistics.fmean(past) + 3 * statistics.stdev(past) + 1e-9:
                expected.append((provider, dt.date(month // 12, month % 12 + 1, 1), len(own[month]), pytest.approx(sum(own[month])),
                                 pytest.approx(statistics.fmean(past)), pytest.approx(statistics.stdev(past))))
    got = sorted(map(tuple, billing_spikes(spark.createDataFrame(claims, CLAIMS)).collect()))
    assert got == sorted(expected, key=lambda r: r[:2]) and ("A", dt.date(2024, 8, 1)) in {r[:2] for r in got}


def test_best_threshold_of_all_values(spark, scratch_dir):
    rng, rows = random.Random(4), []
    for pattern, current in (("a", 0.5), ("b", 3.0), ("none", 1.0)):
        for _ in range(200):
            x = round(rng.random() * 4, 1)
            rows.append((pattern, x, current, pattern != "none" and rng.random() < x / 5))
    expected = []
    for pattern, current in (("a", 0.5), ("b", 3.0), ("none", 1.0)):
        own, tried = [(x, y) for p, x, _, y in rows if p == pattern], {}
        for t in {x for x, _ in own} | {current}:
            tp, fp, fn = sum(y and x > t for x, y in own), sum(not y and x > t for x, y in own), sum(y and x <= t for x, y in own)
            tried[t] = (2 * tp / (2 * tp + fp + fn) if tp else 0.0, t, tp / (tp + fp) if tp else 0.0, tp / (tp + fn) if tp else 0.0)
        f1, t, precision, recall = max(tried.values())
        expected.append((pattern, current, tried[current][0], t, f1, precision, recall))
    lake = Lake(spark, scratch_dir)
    got = best_thresholds(spark.createDataFrame(rows, "pattern string, measure double, current double, is_fraud boolean"), lambda d: lake.checkpoint(d, "t"))
    assert sorted(map(tuple, got.collect())) == [pytest.approx(e) if not isinstance(e[0], str) else (e[0], *map(pytest.approx, e[1:])) for e in expected]


def test_tuning_covers_every_rule(spark, sf001):
    got = claims_audits.rule_threshold_tuning(spark, sf001).collect()
    assert len(got) == 6 and all(r.best_f1 >= r.current_f1 >= 0 for r in got)


def test_a_delivery_changes_profiles_like_a_full_run(spark, sf001):
    job, start = ClaimsJob(spark, sf001), dt.date(2024, 12, 1)
    flags = {r.provider_id: r.flags for r in job.flags.select("provider_id", flag_names().alias("flags")).collect()}
    got = {r.provider_id: r for r in claims_delivery.claims_new_delivery(spark, sf001).collect()}
    new = job.clean_claims.where(F.col("claim_start_date") >= F.lit(start))
    assert sum(r.new_claims for r in got.values()) == new.count() > 0
    assert all(r.flags_after == flags[p] for p, r in got.items())
    assert {r.provider_id for r in new.select("provider_id").collect()} <= set(got)
    old = job.clean_claims.where(~F.coalesce(F.col("claim_start_date") >= F.lit(start), F.lit(False)))
    earlier = {r.provider_id for r in old.select("provider_id").distinct().collect()}
    assert all((r.flags_before is None) == (p not in earlier) for p, r in got.items())


def test_a_delivery_handled_again_changes_nothing(spark, sf001, scratch_dir):
    job = ClaimsJob(spark, sf001)
    store = ClaimsStore(Lake(spark, scratch_dir), job.source("provider_labels"))
    parts = [job.clean_claims.where(F.pmod(F.xxhash64("claim_id"), F.lit(3)) == i) for i in range(3)]
    assert [store.add(f"part {i}", p) for i, p in enumerate(parts)] == [0, 1, 2]
    files = lambda: sorted(store.lake.read(store.CLAIMS).inputFiles() + store.lake.read(store.FEATURES).inputFiles())
    before = files()
    assert store.add("part 1", parts[1]) == 1 and files() == before
    whole = apply_rule_flags(job.features).select("provider_id", "total_claims", "unique_patients", "is_fraud", "anomaly_count")
    grown = apply_rule_flags(store.features(2)).select(whole.columns)
    assert grown.exceptAll(whole).isEmpty() and grown.count() == whole.count()


def test_alerts_are_compared_with_the_run_before(spark, scratch_dir):
    # The alerts are made up for this test.
    history = AlertHistory(Lake(spark, scratch_dir))
    def run(**severities):
        rows = [(p, s, 0.5, i, f"{p} {s}") for i, (p, s) in enumerate(severities.items())]
        number = history.add(spark.createDataFrame(rows, "provider_id string, alert_severity string, risk_score double, priority_rank int, top_reasons string"))
        return {r.provider_id: (r.change, r.alert_severity_before, r.alert_severity_after, r.top_reasons) for r in history.changes(number).collect()}
    assert run(A="high", B="medium") == {"A": ("new", None, "high", "A high"), "B": ("new", None, "medium", "B medium")}
    assert run(A="critical", B="medium", C="high") == {"A": ("raised", "high", "critical", "A critical"), "C": ("new", None, "high", "C high")}
    assert run(A="high", C="high") == {"A": ("lowered", "critical", "high", "A high"), "B": ("gone", "medium", None, "B medium")}
    assert {p: c[0] for p, c in run().items()} == {"A": "gone", "C": "gone"}
    assert {p: c[0] for p, c in run(C="high").items()} == {"C": "new"} and run(C="high") == {}


def test_a_delivery_changes_alerts(spark, sf001):
    got = claims_delivery.alert_changes_by_run(spark, sf001).collect()
    latest = {r.provider_id: r.alert_severity for r in ClaimsJob(spark, sf001).alerts.collect()}
    assert got and all(r.alert_severity_after == latest.get(r.provider_id) for r in got)
