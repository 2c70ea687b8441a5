"""Audits of billing behaviour (resubmitted claims, crowded days, one-procedure billing, visits during a stay, shared patients) and export files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import iso_date
from riskloom.operators import billing as B
from riskloom.operators import rings
from riskloom.operators.claims import code_arrays
from riskloom.operators.rules import outlier_cut
from riskloom.plans.claims import ClaimsJob
from riskloom.sources.tables import read_table


def claims_resubmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per provider, the claims delivered again with other amounts or dates.

    Repeats of a delivery are dropped first, so delivering a row again changes nothing.
    """
    values = ["reimbursement_amount", "deductible_paid", "claim_start_date", "claim_end_date"]
    versions = ClaimsJob(spark, source_dir).clean_claims.select("provider_id", "claim_id", *values).distinct()
    # A null counts as a value of its own beside others.
    several = lambda c: F.count_distinct(F.struct(c)) > 1
    claims = versions.groupBy("provider_id", "claim_id").agg(
        F.count("*").alias("versions"),
        (several("reimbursement_amount") | several("deductible_paid")).alias("amounts"),
        (several("claim_start_date") | several("claim_end_date")).alias("dates"),
        (F.max("reimbursement_amount") - F.min("reimbursement_amount")).alias("spread"),
    ).where("versions > 1")
    return claims.groupBy("provider_id").agg(
        F.count("*").alias("resubmitted_claims"),
        F.sum("versions").alias("versions"),
        F.count_if("amounts").alias("amount_changed"),
        F.count_if("dates").alias("dates_changed"),
        F.sum("spread").alias("amount_spread"),
    )


def physician_daily_load(spark: SparkSession, source_dir: str, limit: int = 20) -> DataFrame:
    """Per physician, how many patients a working day has, and the days with more than ``limit``."""
    claims = ClaimsJob(spark, source_dir).clean_claims.where(
        "claim_start_date is not null and attending_physician not in ('UNKNOWN', 'NA')"
    ).select("attending_physician", "claim_start_date", "beneficiary_id", "provider_id")
    days = claims.groupBy("attending_physician", "claim_start_date").agg(F.count_distinct("beneficiary_id").alias("patients"))
    loads = days.groupBy("attending_physician").agg(
        F.count("*").alias("working_days"),
        F.avg("patients").alias("mean_daily_patients"),
        F.max(F.struct("patients", (-F.unix_date("claim_start_date")).alias("earliest"))).alias("busiest"),
        F.count_if(F.col("patients") > limit).alias("days_over_limit"),
    )
    providers = claims.groupBy("attending_physician").agg(F.count_distinct("provider_id").alias("providers"))
    return loads.join(providers, "attending_physician").select(
        "attending_physician", "working_days", "mean_daily_patients",
        F.date_from_unix_date(-F.col("busiest.earliest")).alias("busiest_day"),
        F.col("busiest.patients").alias("busiest_day_patients"), "days_over_limit", "providers",
    )


def provider_main_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The procedure each provider bills for most of its patients, their share, and the diagnoses it goes with."""
    codes = None
    for source in ("inpatient_claims", "outpatient_claims"):
        claims = read_table(spark, source_dir, source)
        part = code_arrays(claims, source, keep=("BeneID",))
        codes = part if codes is None else codes.unionByName(part)
    billed = codes.select("provider_id", "BeneID", "diagnosis_codes", F.explode("procedure_codes").alias("procedure_code"))
    patients = billed.groupBy("provider_id", "procedure_code").agg(F.count_distinct("BeneID").alias("n"))
    main = patients.groupBy("provider_id").agg(F.max("n").alias("procedure_patients")).join(patients, "provider_id")
    main = main.where("n = procedure_patients").groupBy("provider_id", "procedure_patients").agg(F.min("procedure_code").alias("procedure_code"))
    diagnoses = billed.join(main.select("provider_id", "procedure_code"), ["provider_id", "procedure_code"]).select(
        "provider_id", F.explode("diagnosis_codes").alias("code")).groupBy("provider_id").agg(F.count_distinct("code").alias("diagnoses"))
    every = codes.groupBy("provider_id").agg(F.count_distinct("BeneID").alias("patients"))
    return main.join(every, "provider_id").join(diagnoses, "provider_id", "left").select(
        "provider_id", "procedure_code", "procedure_patients", "patients",
        (F.col("procedure_patients") / F.col("patients")).alias("patient_share"), F.coalesce("diagnoses", F.lit(0)).alias("diagnoses"),
    )


def claims_during_other_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims for patients who were in hospital at another provider on that day.

    Days of admission and discharge don't count, since patients are transferred then. Stays are spread over their days, so
    that claims meet them by equal patient and day and a patient with very many of both stays cheap.
    """
    job = ClaimsJob(spark, source_dir)
    stays = job.source("inpatient_claims").select(
        F.col("BeneID").alias("beneficiary_id"), F.col("Provider").alias("provider_id"),
        F.date_add(iso_date("AdmissionDt"), 1).alias("first"), F.date_sub(iso_date("DischargeDt"), 1).alias("last"),
    ).where("first <= last")
    days = job.lake.checkpoint(stays.select(
        "beneficiary_id", "provider_id", F.explode(F.sequence("first", "last")).alias("claim_start_date")).distinct(), "hospital_days")
    providers = days.groupBy("beneficiary_id", "claim_start_date").agg(F.count("*").alias("providers"))
    met = job.clean_claims.join(providers, ["beneficiary_id", "claim_start_date"]).join(
        days.withColumn("own", F.lit(1)), ["beneficiary_id", "claim_start_date", "provider_id"], "left")
    return met.withColumn("other_providers", F.col("providers") - F.coalesce("own", F.lit(0))).where("other_providers > 0").select(
        "claim_type", "claim_id", "provider_id", "beneficiary_id", "claim_start_date", "reimbursement_amount", "other_providers")


def claims_file_layout(spark: SparkSession, source_dir: str, files: int = 8) -> DataFrame:
    """The clean claims written as ``files`` evenly filled files, with the rows of each."""
    job = ClaimsJob(spark, source_dir)
    table = job.lake.overwrite(job.clean_claims.repartition(files), "silver/claims_for_export")
    rows = table.groupBy(F.input_file_name().alias("file")).agg(F.count("*").alias("row_count"))
    return rows.select(F.row_number().over(Window.orderBy("file")).alias("file_number"), "row_count")


def scored_tables_by_provider(spark: SparkSession, source_dir: str, files: int = 4) -> DataFrame:
    """The four scored tables published in files that each hold a range of providers; one row per file.

    A provider's rows never span two files, and files are sorted, so a lookup of one provider reads one of them.
    """
    job = ClaimsJob(spark, source_dir)
    tables = {
        "provider_risk_scores": job.risk_scores, "fraud_alerts": job.alerts,
        "peer_benchmark": job.peer_benchmark, "investigator_work_queue": job.work_queue,
    }
    figures = []
    for name, df in tables.items():
        stored = job.lake.cluster(df, f"gold/by_provider/{name}", "provider_id", files)
        figures.append(stored.groupBy(F.lit(name).alias("table_name"), F.input_file_name().alias("file")).agg(
            F.min("provider_id").alias("first_provider"), F.max("provider_id").alias("last_provider"), F.count("*").alias("row_count")))
    in_order = Window.partitionBy("table_name").orderBy("first_provider")
    return reduce(DataFrame.unionByName, figures).select(
        "table_name", F.row_number().over(in_order).alias("file_number"), "first_provider", "last_provider", "row_count")


def provider_case_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each provider is paid against what others are paid for the same diagnoses."""
    return B.case_mix(ClaimsJob(spark, source_dir).clean_claims)


def provider_billing_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a provider bills far more than in all its months before."""
    return B.billing_spikes(ClaimsJob(spark, source_dir).clean_claims)


def rule_threshold_tuning(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each fraud rule the threshold that best separates labelled fraud, beside the one in use."""
    job = ClaimsJob(spark, source_dir)
    limits = {
        "duplicate_claims": (F.col("duplicate_claim_ratio"), F.lit(job.rules.duplicate_ratio)),
        "deceased_billing": (F.col("deceased_patient_claims"), F.lit(0)),
        "high_volume": (F.col("total_claims") / F.col("unique_patients"), F.lit(job.rules.claims_per_patient)),
        "upcoding": (F.col("high_cost_procedure_ratio"), F.lit(job.rules.high_cost_ratio)),
        "weekend_billing": (F.col("weekend_claim_ratio"), F.lit(job.rules.weekend_ratio)),
        "high_reimbursement": (F.col("reimbursement_per_patient"), outlier_cut(job.features, job.rules)),
    }
    labelled = job.features.join(job.source("provider_labels").select(F.col("Provider").alias("provider_id")), "provider_id", "left_semi")
    return B.best_thresholds(B.rule_measures(labelled, limits), materialize=lambda df: job.lake.checkpoint(df, "thresholds"))


def provider_rings(spark: SparkSession, source_dir: str, min_shared: int = 3, min_overlap: float = 0.05) -> DataFrame:
    """Providers tied together by unusually many shared patients, directly or through others: a sign of collusion."""
    job = ClaimsJob(spark, source_dir)
    claims = [job.source(s).select(F.col("Provider").alias("provider_id"), F.col("BeneID").alias("beneficiary_id"))
              for s in ("outpatient_claims", "inpatient_claims")]
    visits = job.lake.checkpoint(claims[0].union(claims[1]).dropna().distinct(), "visits")
    fraudulent = job.source("provider_labels").where("PotentialFraud = 'Yes'").select(F.col("Provider").alias("provider_id")).distinct()
    links = rings.provider_links(visits, job.lake.checkpoint, min_shared, min_overlap)
    return rings.provider_rings(links, fraudulent, job.lake.checkpoint)
