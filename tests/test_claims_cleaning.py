"""Claims cleaning on rows built here, including dirty dates, amounts and repeated patients."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.functions.columns import iso_date, text_to_double, whole_years
from riskloom.operators import claims as C
from riskloom.sources.tables import BENEFICIARY_COLUMNS, INPATIENT_COLUMNS, OUTPATIENT_COLUMNS, missing_columns


def _text_frame(spark, columns, rows):
    schema = ", ".join(f"`{c}` string" for c in columns)
    full = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(full, schema)


def test_iso_date_is_strict(spark):
    values = ["2024-02-29", "2023-02-29", "2023-02-30", "20230105", " 2023-01-05", "NA", "", None, "2023-1-5"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["d"] for r in df.select(iso_date(F.col("v")).alias("d")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 8


def test_amount_text(spark):
    values = ["490", "NA", ".50", " 70", "abc", None, "NaN", "1e3"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["a"] for r in df.select(text_to_double(F.col("v")).alias("a")).collect()]
    assert got == [490.0, 0.0, 0.5, 70.0, 0.0, 0.0, 0.0, 1000.0]


def test_whole_years(spark):
    df = spark.createDataFrame(
        [(dt.date(1950, 1, 2), dt.date(2025, 1, 1)), (dt.date(1950, 1, 1), dt.date(2025, 1, 1)), (None, dt.date(2025, 1, 1))],
        "b date, a date",
    )
    got = [r["y"] for r in df.select(whole_years(F.col("b"), F.col("a")).alias("y")).collect()]
    assert got == [74, 75, None]


def test_patient_pick_prefers_latest_death_date(spark):
    bene = _text_frame(spark, BENEFICIARY_COLUMNS, [
        {"BeneID": "B1", "DOB": "1940-05-01", "DOD": "NA", "State": "10", "Gender": "1"},
        {"BeneID": "B1", "DOB": "1940-05-01", "DOD": "2024-03-01", "State": "10", "Gender": "1"},
        {"BeneID": "B1", "DOB": "1940-05-01", "DOD": "2023-03-01", "State": "10", "Gender": "1"},
        {"BeneID": "B2", "DOB": "NA", "DOD": "NA", "State": "11", "Gender": "2",
         "ChronicCond_Alzheimer": "1", "ChronicCond_Cancer": "2", "ChronicCond_stroke": "NA"},
    ])
    out = {r["beneficiary_id"]: r for r in C.clean_patients(bene, dt.date(2025, 1, 1)).collect()}
    assert out["B1"]["dod"] == dt.date(2024, 3, 1) and out["B1"]["is_deceased"]
    assert out["B1"]["beneficiary_age"] == 84
    assert out["B2"]["beneficiary_age"] == 0 and not out["B2"]["is_deceased"]
    assert out["B2"]["chronic_condition_count"] == 3


def test_clean_claims_rows_and_types(spark):
    inp = _text_frame(spark, INPATIENT_COLUMNS, [
        {"BeneID": "B1", "ClaimID": "C1", "Provider": "P1", "ClaimStartDt": "2024-01-10", "ClaimEndDt": "2024-01-05",
         "AdmissionDt": "2024-01-10", "InscClaimAmtReimbursed": "1000", "DeductibleAmtPaid": "NA",
         "AttendingPhysician": None, "ClmDiagnosisCode_1": "NA", "ClmProcedureCode_1": "4154"},
    ])
    outp = _text_frame(spark, OUTPATIENT_COLUMNS, [
        {"BeneID": "B9", "ClaimID": "C2", "Provider": "P1", "ClaimStartDt": "2024-01-13", "ClaimEndDt": "NA",
         "InscClaimAmtReimbursed": " 20", "DeductibleAmtPaid": "0", "AttendingPhysician": "NA"},
        {"BeneID": "B9", "ClaimID": "C2", "Provider": "P1", "ClaimStartDt": "2024-01-13", "ClaimEndDt": "NA",
         "InscClaimAmtReimbursed": " 20", "DeductibleAmtPaid": "0", "AttendingPhysician": "NA"},
    ])
    bene = _text_frame(spark, BENEFICIARY_COLUMNS, [{"BeneID": "B1", "DOB": "1950-06-01", "DOD": "NA", "State": "5"}])
    rows = C.build_clean_claims(inp, outp, bene, dt.date(2025, 1, 1)).collect()
    assert len(rows) == 3
    by_type = {r["claim_type"]: r for r in rows}
    ip = by_type["inpatient"]
    assert ip["claim_duration_days"] == -5
    assert ip["attending_physician"] == "UNKNOWN" and ip["deductible_paid"] == 0.0
    assert ip["beneficiary_state"] == "5" and ip["is_weekend_claim"] is False
    op = by_type["outpatient"]
    assert op["claim_duration_days"] == 0 and op["admission_date"] is None
    assert op["attending_physician"] == "NA" and op["reimbursement_amount"] == 20.0
    assert op["dob"] is None and op["beneficiary_state"] is None
    assert op["is_weekend_claim"] is True


def test_missing_columns_sorted_and_extras_pass(spark):
    df = spark.createDataFrame([("x", "y", "z")], "Provider string, Extra string, Other string")
    assert missing_columns(df, ["Provider", "PotentialFraud", "Another"]) == ["Another", "PotentialFraud"]
    assert missing_columns(df, []) == []


def test_code_arrays_skip_missing(spark):
    df = _text_frame(spark, OUTPATIENT_COLUMNS, [
        {"ClaimID": "C1", "Provider": "P", "ClmDiagnosisCode_1": "1", "ClmDiagnosisCode_3": "NA",
         "ClmDiagnosisCode_5": "5", "ClmDiagnosisCode_6": "", "ClmDiagnosisCode_7": "5", "ClmProcedureCode_2": " 9"},
    ])
    r = C.code_arrays(df, "outpatient").collect()[0]
    assert r["diagnosis_codes"] == ["1", "5", "5"]
    assert r["procedure_codes"] == [" 9"]


def test_date_violations(spark):
    df = _text_frame(spark, INPATIENT_COLUMNS, [
        {"ClaimID": "C1", "Provider": "P", "ClaimStartDt": "2023-02-30", "ClaimEndDt": "2023-01-01",
         "AdmissionDt": "NA", "DischargeDt": None},
    ])
    got = sorted((r["column_name"], r["raw_value"]) for r in C.date_violations(
        df, "inpatient", ["ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"]).collect())
    assert got == [("AdmissionDt", "NA"), ("ClaimStartDt", "2023-02-30")]


def test_claims_are_not_sorted_to_find_their_patients(spark):
    claims = lambda n, columns: spark.range(n).select(*[F.concat(F.lit("B"), F.col("id") % 7).alias(c) if c == "BeneID" else F.lit("1").alias(c) for c in columns])
    people = spark.range(5).select(*[F.concat(F.lit("B"), "id").alias(c) if c == "BeneID" else F.lit("1").alias(c) for c in BENEFICIARY_COLUMNS])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = C.build_clean_claims(claims(7, INPATIENT_COLUMNS), claims(70, OUTPATIENT_COLUMNS), people, dt.date(2025, 1, 1))
        known = {r["beneficiary_id"]: (r["n"], r["known"]) for r in joined.groupBy("beneficiary_id").agg(
            F.count("*").alias("n"), F.count("chronic_condition_count").alias("known")).collect()}
        assert known == {f"B{i}": (11, 11 if i < 5 else 0) for i in range(7)}
        assert "SortMergeJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
