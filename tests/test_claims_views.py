"""Claims dashboards and landing checks over the delivered tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskloom.plans import claims, claims_marts
from riskloom.plans.claims import ClaimsJob
from riskloom.plans.claims_intake import column_profile
from riskloom.sinks.lake import Lake
from riskloom.sources.tables import CLAIMS_SOURCES, LABEL_COLUMNS, missing_columns, read_csv_table


def test_landing_stops_before_writing_when_a_column_is_missing(spark, sf001, scratch_dir):
    folder = scratch_dir + "/delivery"
    for name in CLAIMS_SOURCES:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "provider_labels":
            df = df.drop("PotentialFraud")
        df.write.parquet(f"{folder}/{name}.parquet")
    lake = Lake(spark, scratch_dir + "/lake")
    with pytest.raises(ValueError, match="PotentialFraud"):
        ClaimsJob(spark, folder, lake=lake).landing
    assert not os.path.exists(scratch_dir + "/lake")


def test_csv_delivery_lands_like_the_table(spark, sf001, scratch_dir):
    for name in CLAIMS_SOURCES:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.csv(f"{scratch_dir}/{name}.csv", header=True, quote='"', escape='"')
    job = ClaimsJob(spark, scratch_dir, reader=read_csv_table)
    counts = {r.table_name: r.row_count for r in job.landing.collect()}
    assert counts == {name: spark.read.parquet(f"{sf001}/{name}.parquet").count() for name in CLAIMS_SOURCES}
    figures = lambda j: j.clean_claims.agg(F.sum("reimbursement_amount"), F.sum("chronic_condition_count"), F.count("claim_start_date")).first()
    assert figures(job) == figures(ClaimsJob(spark, sf001))


def test_csv_header_names_the_columns(spark, scratch_dir):
    for name, columns in CLAIMS_SOURCES.items():
        wanted = columns[1:] if name == "beneficiaries" else columns
        spark.createDataFrame([["1"] * len(wanted)], wanted).write.csv(f"{scratch_dir}/{name}.csv", header=True)
    with pytest.raises(ValueError, match="BeneID"):
        ClaimsJob(spark, scratch_dir, reader=read_csv_table).landing


def test_landing_counts_and_stamp(spark, sf001):
    rows = {r["table_name"]: r for r in claims.claims_raw_landing(spark, sf001).collect()}
    assert set(rows) == set(CLAIMS_SOURCES)
    for name, r in rows.items():
        assert r["row_count"] == spark.read.parquet(f"{sf001}/{name}.parquet").count()
        assert r["missing_columns"] == []


def test_exec_summary_agrees_with_scores(spark, sf001):
    s = claims_marts.claims_exec_summary(spark, sf001).first()
    scores = ClaimsJob(spark, sf001).risk_scores
    assert s["total_providers"] == scores.count()
    assert s["critical_count"] + s["high_count"] + s["medium_count"] + s["low_count"] == s["total_providers"]
    assert s["total_alerts"] == s["total_providers"] - s["low_count"]
    assert s["fraud_caught"] <= s["known_fraud"]


def test_hit_rate_order_and_bounds(spark, sf001):
    rows = claims_marts.severity_hit_rate(spark, sf001).collect()
    order = {"critical": 0, "high": 1, "medium": 2}
    ranks = [order.get(r["alert_severity"], 3) for r in rows]
    assert ranks == sorted(ranks)
    assert all(r["confirmed_fraud"] <= r["alerts"] for r in rows)


def test_alerts_by_state_claim_totals(spark, sf001):
    got = {r["beneficiary_state"]: r for r in claims_marts.alerts_by_state(spark, sf001).collect()}
    clean = ClaimsJob(spark, sf001).clean_claims
    exact = clean.groupBy(F.coalesce("beneficiary_state", F.lit("UNKNOWN")).alias("s")).count().collect()
    assert {r["s"]: r["count"] for r in exact} == {k: v["all_claims"] for k, v in got.items()}
    assert all(v["alerted_claims"] <= v["all_claims"] for v in got.values())


def test_top_lists(spark, sf001):
    ranking = claims_marts.risk_ranking_top(spark, sf001).collect()
    assert [r["priority_rank"] for r in ranking] == list(range(1, len(ranking) + 1))
    assert len(ranking) <= 100
    panel = claims_marts.peer_panel_top(spark, sf001).collect()
    assert len(panel) <= 50 and all(r["alert_severity"] in ("critical", "high") for r in panel)
    scores = [r["risk_score"] for r in panel]
    assert scores == sorted(scores, reverse=True)


def test_whole_run_publishes_every_layer(spark, sf001):
    rows = {r["table_name"]: r["row_count"] for r in claims.claims_fraud_run(spark, sf001).collect()}
    assert rows["gold/fraud_alerts"] == rows["gold/investigator_work_queue"]
    assert rows["silver/provider_features"] == rows["gold/provider_risk_scores"] == rows["gold/provider_peer_benchmark"]


def test_primary_state_takes_the_biggest_state_and_breaks_ties_by_code(spark):
    from riskloom.operators import features as FE

    rows = [
        ("P1", "CA"), ("P1", "CA"), ("P1", "NY"),
        ("P2", "TX"), ("P2", "AL"),
        ("P3", None), ("P3", None), ("P3", "WA"),
        ("P4", "NY"),
    ]
    claims_df = spark.createDataFrame(rows, "provider_id string, beneficiary_state string")
    got = {r["provider_id"]: r["primary_state"] for r in FE.primary_state(claims_df).collect()}
    assert got == {"P1": "CA", "P2": "AL", "P3": "UNKNOWN", "P4": "NY"}


def test_state_peer_means_match_a_brute_force(spark, sf001):
    job = ClaimsJob(spark, sf001)
    got = claims.provider_peer_by_state(spark, sf001).toPandas().set_index("provider_id")
    feats = job.features.toPandas().set_index("provider_id")
    assert len(got) == len(feats)
    for state, grp in got.groupby("primary_state"):
        peers = feats.loc[grp.index]
        assert (grp["state_providers"] == len(grp)).all()
        assert abs(grp["state_avg_total_claims"].iloc[0] - round(peers["total_claims"].mean(), 2)) < 0.011
        assert abs(grp["state_avg_claim_amount"].iloc[0] - round(peers["avg_claim_amount"].mean(), 2)) < 0.011


def test_each_csv_file_is_read_by_its_own_header(spark, scratch_dir):
    rows = [("P1", "Yes"), ("P2", 'No, "said" they'), ("P3", None), (" P4", "N")]
    whole = spark.createDataFrame(rows, "Provider string, PotentialFraud string").coalesce(1)
    text = {"quote": '"', "escape": '"', "header": True, "ignoreLeadingWhiteSpace": False}
    whole.write.csv(f"{scratch_dir}/provider_labels.csv", **text)
    whole.select("PotentialFraud", F.lit("x").alias("note"), "Provider").write.mode("append").csv(f"{scratch_dir}/provider_labels.csv", **text)
    got = read_csv_table(spark, scratch_dir, "provider_labels")
    assert sorted(got.columns) == ["PotentialFraud", "Provider", "note"]
    assert sorted(map(str, got.select("Provider", "PotentialFraud").collect())) == sorted(map(str, whole.union(whole).collect()))
    whole.select("Provider").write.mode("append").csv(f"{scratch_dir}/provider_labels.csv", **text)
    assert missing_columns(read_csv_table(spark, scratch_dir, "provider_labels"), LABEL_COLUMNS) == ["PotentialFraud"]


def test_column_profile(spark):
    rows = [(" b", None), ("", "é"), ("0a", "z"), ("0a", "Z"), (None, None)]
    got = column_profile(spark.createDataFrame(rows, "x string, y string"), "t", ["y", "x"]).collect()
    assert [tuple(r) for r in got] == [("t", "y", 5, 3, "Z", "é"), ("t", "x", 5, 3, " b", "0a")]
    assert [tuple(r) for r in column_profile(spark.createDataFrame([], "x string"), "t", ["x"]).collect()] == [("t", "x", 0, 0, None, None)]
