"""Readers for the delivered source tables and their expected column lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Expected columns of the four claims deliveries (presence is checked; extra columns pass).
DIAGNOSIS_COLUMNS = [f"ClmDiagnosisCode_{i}" for i in range(1, 11)]
PROCEDURE_COLUMNS = [f"ClmProcedureCode_{i}" for i in range(1, 7)]

INPATIENT_COLUMNS = [
    "BeneID", "ClaimID", "ClaimStartDt", "ClaimEndDt", "Provider", "InscClaimAmtReimbursed",
    "AttendingPhysician", "OperatingPhysician", "OtherPhysician", "AdmissionDt", "ClmAdmitDiagnosisCode",
    "DeductibleAmtPaid", "DischargeDt", "DiagnosisGroupCode",
    *DIAGNOSIS_COLUMNS, *PROCEDURE_COLUMNS,
]
OUTPATIENT_COLUMNS = [
    "BeneID", "ClaimID", "ClaimStartDt", "ClaimEndDt", "Provider", "InscClaimAmtReimbursed",
    "AttendingPhysician", "OperatingPhysician", "OtherPhysician",
    *DIAGNOSIS_COLUMNS, *PROCEDURE_COLUMNS,
    "DeductibleAmtPaid", "ClmAdmitDiagnosisCode",
]
CHRONIC_COLUMNS = [
    "ChronicCond_Alzheimer", "ChronicCond_Heartfailure", "ChronicCond_KidneyDisease", "ChronicCond_Cancer",
    "ChronicCond_ObstrPulmonary", "ChronicCond_Depression", "ChronicCond_Diabetes", "ChronicCond_IschemicHeart",
    "ChronicCond_Osteoporasis", "ChronicCond_rheumatoidarthritis", "ChronicCond_stroke",
]
BENEFICIARY_COLUMNS = [
    "BeneID", "DOB", "DOD", "Gender", "Race", "RenalDiseaseIndicator", "State", "County",
    "NoOfMonths_PartACov", "NoOfMonths_PartBCov", *CHRONIC_COLUMNS,
    "IPAnnualReimbursementAmt", "IPAnnualDeductibleAmt", "OPAnnualReimbursementAmt", "OPAnnualDeductibleAmt",
]
LABEL_COLUMNS = ["Provider", "PotentialFraud"]

CLAIMS_SOURCES: dict[str, list[str]] = {
    "outpatient_claims": OUTPATIENT_COLUMNS,
    "inpatient_claims": INPATIENT_COLUMNS,
    "beneficiaries": BENEFICIARY_COLUMNS,
    "provider_labels": LABEL_COLUMNS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A delivered Parquet table by name."""
    return spark.read.parquet(table_path(folder, name))


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table delivered as CSV, ``<name>.csv`` (a file or a folder of files), with every column as text.

    Each file is read by its own header, whatever the order of its columns. A column that some files lack is null there,
    but an expected one is left out altogether, so that the check of the columns finds it missing.
    """
    path, layout = f"{folder.rstrip('/')}/{name}.csv", {"header": True, "inferSchema": False, "quote": '"', "escape": '"'}
    lines = spark.read.text(path)
    if len(lines.inputFiles()) < 2:
        return spark.read.csv(path, **layout)
    first = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")).where("start = 0")
    headers = first.withColumn("line", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "line").alias("header"))
    alike = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    parts = [spark.read.csv(r.files, **layout) for r in alike]
    whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return whole.drop(*[c for c in CLAIMS_SOURCES.get(name, []) if not all(c in p.columns for p in parts)])


def missing_columns(df: DataFrame, expected: list[str]) -> list[str]:
    """Sorted expected column names absent from ``df`` (extra columns are fine)."""
    return sorted(set(expected) - set(df.columns))
