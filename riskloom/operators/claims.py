"""Claims cleaning: type the raw text deliveries, stack both claim sources and attach the patient.

Everything here is a narrow projection except the patient attach, which is one shuffle join on
``beneficiary_id`` after the patient deliveries are reduced to one row per patient.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import iso_date, sum_columns, text_to_double, text_to_int, whole_years
from riskloom.sources.tables import CHRONIC_COLUMNS, DIAGNOSIS_COLUMNS, PROCEDURE_COLUMNS

CLAIM_COLUMNS = [
    "beneficiary_id", "claim_id", "provider_id", "claim_type", "claim_start_date", "claim_end_date",
    "admission_date", "reimbursement_amount", "deductible_paid", "claim_duration_days",
    "attending_physician", "primary_diagnosis_code", "primary_procedure_code",
]
PATIENT_COLUMNS = [
    "dob", "dod", "is_deceased", "beneficiary_age", "chronic_condition_count",
    "beneficiary_gender", "beneficiary_state",
]
CLEAN_COLUMNS = [*CLAIM_COLUMNS, *PATIENT_COLUMNS, "is_weekend_claim"]


def _claim_projection(df: DataFrame, claim_type: str) -> DataFrame:
    start = iso_date("ClaimStartDt")
    end = iso_date("ClaimEndDt")
    if claim_type == "inpatient":
        admission: Column = iso_date("AdmissionDt")
        duration: Column = F.coalesce(F.datediff(end, start), F.lit(0))
    else:
        admission = F.lit(None).cast("date")
        duration = F.lit(0)
    return df.select(
        F.col("BeneID").alias("beneficiary_id"),
        F.col("ClaimID").alias("claim_id"),
        F.col("Provider").alias("provider_id"),
        F.lit(claim_type).alias("claim_type"),
        start.alias("claim_start_date"),
        end.alias("claim_end_date"),
        admission.alias("admission_date"),
        text_to_double("InscClaimAmtReimbursed").alias("reimbursement_amount"),
        text_to_double("DeductibleAmtPaid").alias("deductible_paid"),
        duration.cast("int").alias("claim_duration_days"),
        F.coalesce(F.col("AttendingPhysician"), F.lit("UNKNOWN")).alias("attending_physician"),
        F.col("ClmDiagnosisCode_1").alias("primary_diagnosis_code"),
        F.col("ClmProcedureCode_1").alias("primary_procedure_code"),
    )


def clean_inpatient(df: DataFrame) -> DataFrame:
    """Typed inpatient stays: duration is end minus start in days (0 when a date is unreadable)."""
    return _claim_projection(df, "inpatient")


def clean_outpatient(df: DataFrame) -> DataFrame:
    """Typed outpatient claims: duration 0 and no admission date."""
    return _claim_projection(df, "outpatient")


def clean_patients(beneficiaries: DataFrame, as_of: dt.date) -> DataFrame:
    """One typed row per patient.

    A patient delivered several times keeps the record with the latest date of death (a date beats
    ``NA``); the remaining columns break ties so the pick is the same on every run.
    """
    dob = iso_date("DOB")
    dod = iso_date("DOD")
    conditions = sum_columns([text_to_int(c) for c in CHRONIC_COLUMNS])
    typed = beneficiaries.select(
        F.col("BeneID").alias("beneficiary_id"),
        dod.alias("dod"),
        dob.alias("dob"),
        conditions.cast("int").alias("chronic_condition_count"),
        F.col("Gender").alias("beneficiary_gender"),
        F.col("State").alias("beneficiary_state"),
    )
    # max of a struct orders by its first field (dod, nulls lowest), then the rest as tie-breaks.
    picked = typed.groupBy("beneficiary_id").agg(
        F.max(F.struct("dod", "dob", "chronic_condition_count", "beneficiary_gender", "beneficiary_state")).alias("p")
    )
    as_of_col = F.lit(as_of).cast("date")
    return picked.select(
        "beneficiary_id",
        F.col("p.dob").alias("dob"),
        F.col("p.dod").alias("dod"),
        F.col("p.dod").isNotNull().alias("is_deceased"),
        F.coalesce(whole_years(F.col("p.dob"), as_of_col), F.lit(0)).alias("beneficiary_age"),
        F.col("p.chronic_condition_count").alias("chronic_condition_count"),
        F.col("p.beneficiary_gender").alias("beneficiary_gender"),
        F.col("p.beneficiary_state").alias("beneficiary_state"),
    )


def stack_claims(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Both typed claim sources as one table, matched by column name."""
    return clean_inpatient(inpatient).unionByName(clean_outpatient(outpatient))


def build_clean_claims(
    inpatient: DataFrame, outpatient: DataFrame, beneficiaries: DataFrame, as_of: dt.date,
    materialize: Callable[[DataFrame], DataFrame] = lambda patients: patients,
) -> DataFrame:
    """One row per delivered claim row with its patient attached (patient columns null when unknown).

    ``materialize`` may write the patients first. Spark splits a patient with very many claims over several tasks only
    where the patients are read from a table, not where they come straight from an aggregate. A task looks its patients up by
    hash and lets the claims pass: sorting both would hold its whole share of the claims, which are many more and wider.
    """
    claims = stack_claims(inpatient, outpatient)
    patients = materialize(clean_patients(beneficiaries, as_of))
    joined = claims.join(patients.hint("shuffle_hash"), "beneficiary_id", "left")
    weekend = F.dayofweek("claim_start_date").isin(1, 7)
    return joined.select(*CLAIM_COLUMNS, *PATIENT_COLUMNS, weekend.alias("is_weekend_claim"))


def code_arrays(df: DataFrame, claim_type: str, keep: Sequence[str] = ()) -> DataFrame:
    """Diagnosis and procedure codes of each claim row as lists, skipping null, empty and ``NA``; ``keep`` names columns to carry."""

    def codes(cols: list[str]) -> Column:
        arr = F.array(*[F.col(c) for c in cols])
        return F.filter(arr, lambda x: x.isNotNull() & (x != "") & (x != "NA"))

    return df.select(
        F.col("ClaimID").alias("claim_id"),
        F.col("Provider").alias("provider_id"),
        F.lit(claim_type).alias("claim_type"),
        codes(DIAGNOSIS_COLUMNS).alias("diagnosis_codes"),
        codes(PROCEDURE_COLUMNS).alias("procedure_codes"),
        *keep,
    )


def date_violations(df: DataFrame, source: str, date_columns: list[str]) -> DataFrame:
    """Every (row, date column) whose non-null value is not an exact, real ``yyyy-MM-dd`` date."""
    stacked = df.select(
        F.col("ClaimID").alias("claim_id"),
        F.col("Provider").alias("provider_id"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in date_columns])
        ).alias("d"),
    )
    return stacked.where(F.col("d.raw_value").isNotNull() & iso_date(F.col("d.raw_value")).isNull()).select(
        F.lit(source).alias("source"), "claim_id", "provider_id", "d.column_name", "d.raw_value"
    )
