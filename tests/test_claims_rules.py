"""Rule flags, reasons text, severity and labels on small provider profiles built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import rules as R

PROFILE_COLUMNS = (
    "provider_id string, total_claims bigint, unique_patients bigint, duplicate_claim_ratio double, "
    "deceased_patient_claims bigint, high_cost_procedure_ratio double, weekend_claim_ratio double, "
    "reimbursement_per_patient double"
)


def _profiles(spark, rows):
    return spark.createDataFrame(rows, PROFILE_COLUMNS)


def _base(pid, **kw):
    row = dict(provider_id=pid, total_claims=10, unique_patients=5, duplicate_claim_ratio=0.0,
               deceased_patient_claims=0, high_cost_procedure_ratio=0.0, weekend_claim_ratio=0.0,
               reimbursement_per_patient=100.0)
    row.update(kw)
    return tuple(row[k] for k in ("provider_id", "total_claims", "unique_patients", "duplicate_claim_ratio",
                                  "deceased_patient_claims", "high_cost_procedure_ratio", "weekend_claim_ratio",
                                  "reimbursement_per_patient"))


@pytest.mark.parametrize(
    "field,at,above,flag",
    [
        ("duplicate_claim_ratio", 0.05, 0.051, "flag_duplicate_claims"),
        ("high_cost_procedure_ratio", 0.50, 0.51, "flag_upcoding"),
        ("weekend_claim_ratio", 0.30, 0.31, "flag_weekend_billing"),
    ],
)
def test_ratio_flags_are_strict(spark, field, at, above, flag):
    rows = [_base("P_AT", **{field: at}), _base("P_ABOVE", **{field: above})]
    out = {r["provider_id"]: r for r in R.apply_rule_flags(_profiles(spark, rows)).collect()}
    assert out["P_AT"][flag] is False
    assert out["P_ABOVE"][flag] is True


def test_volume_and_deceased_flags(spark):
    rows = [
        _base("EXACT", total_claims=500, unique_patients=5),
        _base("OVER", total_claims=501, unique_patients=5),
        _base("DEAD", deceased_patient_claims=1),
        _base("NOPATIENTS", total_claims=1, unique_patients=0),
    ]
    out = {r["provider_id"]: r for r in R.apply_rule_flags(_profiles(spark, rows)).collect()}
    assert not out["EXACT"]["flag_high_volume"]
    assert out["OVER"]["flag_high_volume"]
    assert out["DEAD"]["flag_deceased_billing"]
    assert out["NOPATIENTS"]["flag_high_volume"]


def test_three_sigma_cut_uses_sample_stddev(spark):
    # 20 identical providers and one far outlier: mean + 3 * sample sd lies below the outlier.
    rows = [_base(f"N{i:02d}", reimbursement_per_patient=100.0) for i in range(20)]
    rows.append(_base("OUT", reimbursement_per_patient=10_000.0))
    out = {r["provider_id"]: r for r in R.apply_rule_flags(_profiles(spark, rows)).collect()}
    assert out["OUT"]["flag_high_reimbursement"]
    assert not any(out[f"N{i:02d}"]["flag_high_reimbursement"] for i in range(20))


def test_single_provider_has_zero_spread(spark):
    out = R.apply_rule_flags(_profiles(spark, [_base("ONLY")])).collect()[0]
    assert out["flag_high_reimbursement"] is False


def test_flag_count_and_reasons_order(spark):
    row = _base("MANY", duplicate_claim_ratio=0.0712, deceased_patient_claims=3, weekend_claim_ratio=0.3)
    out = R.apply_rule_flags(_profiles(spark, [row])).collect()[0]
    assert out["anomaly_count"] == 2
    assert out["top_reasons"] == (
        "Deceased patient billing detected (3 claims after date of death), "
        "Duplicate claim ratio 0.07 above threshold 0.05"
    )


def test_reasons_empty_without_flags(spark):
    out = R.apply_rule_flags(_profiles(spark, [_base("CLEAN")])).collect()[0]
    assert out["anomaly_count"] == 0
    assert out["top_reasons"] == ""


def test_reason_number_text(spark):
    rows = [_base("A", high_cost_procedure_ratio=1.0), _base("B", weekend_claim_ratio=0.999)]
    out = {r["provider_id"]: r["top_reasons"] for r in R.apply_rule_flags(_profiles(spark, rows)).collect()}
    assert out["A"] == "High cost procedure ratio 1.0 above threshold 0.5"
    assert out["B"] == "Weekend claim ratio 1.0 above threshold 0.3"


@pytest.mark.parametrize(
    "score,count,expected",
    [
        (0.7, 2, "critical"), (0.69, 2, "high"), (0.7, 1, "high"), (0.5, 0, "high"),
        (0.49, 1, "medium"), (0.3, 0, "medium"), (0.29, 0, "none"), (0.0, 3, "high"),
    ],
)
def test_provider_severity(spark, score, count, expected):
    df = spark.createDataFrame([(score, count)], "s double, c int")
    sev = df.select(R.provider_severity(F.col("s"), F.col("c")).alias("v")).collect()[0]["v"]
    assert sev == expected


def test_risk_label(spark):
    df = spark.createDataFrame([("critical",), ("high",), ("medium",), ("none",)], "s string")
    labels = [r["v"] for r in df.select(R.risk_label(F.col("s")).alias("v")).collect()]
    assert labels == ["Critical", "High", "Medium", "Low"]


def test_pattern_counts_keep_rules_nobody_trips(spark):
    flags = R.apply_rule_flags(_profiles(spark, [_base("A", deceased_patient_claims=2), _base("B")]))
    out = {r["pattern"]: (r["providers"], r["share"]) for r in R.pattern_counts(flags).collect()}
    assert len(out) == 6
    assert out["deceased_billing"] == (1, 0.5)
    assert out["upcoding"] == (0, 0.0)


def test_distinct_counts_over_several_tasks(spark):
    from riskloom.operators.features import DISTINCT_COUNTS, distinct_counts

    rows = [(p, f"b{i % 3}", f"d{i % 2}" if i % 4 else None, "x", None, f"c{i % 7}") for p in ("P", "Q", None) for i in range(10)]
    claims = spark.createDataFrame(rows, "provider_id string, beneficiary_id string, attending_physician string, "
                                         "primary_diagnosis_code string, primary_procedure_code string, claim_id string")
    got = {r["provider_id"]: tuple(r[c] for c in DISTINCT_COUNTS) for r in distinct_counts(claims, claims_per_task=4).collect()}
    assert got == {p: (3, 2, 1, 0, 7) for p in ("P", "Q", None)}


def test_distinct_values_meet_in_more_tasks_as_claims_grow(spark):
    from riskloom.operators.features import distinct_values

    claims = spark.range(4000).selectExpr(
        "concat('P', id % 3) provider_id", "concat('b', id) beneficiary_id", "'UNKNOWN' attending_physician",
        "'d' primary_diagnosis_code", "cast(null as string) primary_procedure_code", "concat('c', id) claim_id")
    for n in (1000, 4000):  # a task's share stays, whatever the session's number of shuffle partitions
        values = distinct_values(claims.limit(n), claims_per_task=50)
        sizes = [r["count"] for r in values.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 2 * n + 6
        assert max(sizes) < 200
