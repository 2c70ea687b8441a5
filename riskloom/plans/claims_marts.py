"""Claims dashboard queries over the published layers (clean claims, features, scores, alerts, queue).

Each query is a single aggregate, filter or top-k over one layer; top-k uses ``orderBy().limit()`` which
Spark plans as a per-partition take-ordered plus a final merge of k rows, never a full sort into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import RunContext
from riskloom.functions.columns import severity_rank
from riskloom.operators import rules as R
from riskloom.operators.fraud_model import cross_fitted_probability
from riskloom.plans.claims import ClaimsJob


def claims_pattern_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers tripping each fraud rule, one row per rule, from one aggregate over the flags."""
    job = ClaimsJob(spark, source_dir)
    return R.pattern_counts(job.flags, job.rules)


def rule_severity_tally(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers per rule-flag count."""
    flags = ClaimsJob(spark, source_dir).flags
    return flags.groupBy("anomaly_count").agg(F.count(F.lit(1)).alias("providers"))


def claims_exec_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of the scored providers."""
    scores = ClaimsJob(spark, source_dir).risk_scores
    sev = F.col("alert_severity")
    return scores.agg(
        F.count(F.lit(1)).alias("total_providers"),
        F.count_if(sev == "critical").alias("critical_count"),
        F.count_if(sev == "high").alias("high_count"),
        F.count_if(sev == "medium").alias("medium_count"),
        F.count_if(sev == "none").alias("low_count"),
        F.count_if(F.col("anomaly_count") >= 1).alias("flagged_providers"),
        F.count_if(F.col("is_fraud")).alias("known_fraud"),
        F.count_if(F.col("is_fraud") & (sev != "none")).alias("fraud_caught"),
        F.round(F.avg("risk_score"), 4).alias("avg_risk_score"),
        F.count_if(sev != "none").alias("total_alerts"),
    )


def risk_ranking_top(spark: SparkSession, source_dir: str, top: int = 100) -> DataFrame:
    """The highest-priority alerts with their work-queue time."""
    job = ClaimsJob(spark, source_dir)
    queue = job.work_queue.select("provider_id", "queue_timestamp")
    top_alerts = job.alerts.where(F.col("priority_rank") <= top)
    return (
        top_alerts.join(queue, "provider_id", "left")
        .select(
            "priority_rank", "provider_id", "alert_severity", "risk_score", "anomaly_count",
            "top_reasons", "is_fraud", "queue_timestamp",
        )
        .orderBy("priority_rank")
    )


def peer_panel_top(spark: SparkSession, source_dir: str, top: int = 50) -> DataFrame:
    """Highest-risk critical and high providers with their peer ratios."""
    bench = ClaimsJob(spark, source_dir).peer_benchmark
    return (
        bench.where(F.col("alert_severity").isin("critical", "high"))
        .orderBy(F.col("risk_score").desc(), F.col("provider_id").asc())
        .limit(top)
        .select(
            "provider_id", "risk_score", "alert_severity", "total_claims", "claims_vs_peer_ratio",
            "reimbursement_per_patient", "reimbursement_vs_peer_ratio", "weekend_claim_ratio",
            "duplicate_claim_ratio",
        )
    )


def open_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open work items, most severe first, then by priority."""
    queue = ClaimsJob(spark, source_dir).work_queue
    return (
        queue.where(F.col("status") == "open")
        .orderBy(severity_rank("alert_severity"), "priority_rank")
        .select(
            "queue_id", "provider_id", "priority_rank", "alert_severity", "risk_score", "top_reasons",
            "total_claims", "total_reimbursement", "status",
        )
    )


def severity_hit_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts and confirmed fraud per severity."""
    alerts = ClaimsJob(spark, source_dir).alerts
    agg = alerts.groupBy("alert_severity").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("is_fraud")).alias("confirmed_fraud")
    )
    return agg.select(
        "alert_severity", "alerts", "confirmed_fraud",
        F.round(F.col("confirmed_fraud") / F.col("alerts"), 4).alias("hit_rate"),
    ).orderBy(severity_rank("alert_severity"), "alert_severity")


def claims_after_death(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims starting after the patient's date of death, per provider."""
    clean = ClaimsJob(spark, source_dir).clean_claims
    after = clean.where(F.col("claim_start_date") > F.col("dod"))
    return after.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("post_death_claims"),
        F.count_distinct("beneficiary_id").alias("distinct_patients"),
        F.min("claim_start_date").alias("first_post_death_date"),
        F.sum("reimbursement_amount").alias("amount"),
    )


def provider_claim_history(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """First and last claim date, days since the first claim and claim totals per provider."""
    ctx = RunContext(claims_as_of=as_of) if as_of else RunContext()
    clean = ClaimsJob(spark, source_dir, ctx=ctx).clean_claims
    agg = clean.groupBy("provider_id").agg(
        F.min("claim_start_date").alias("first_claim_date"),
        F.max("claim_start_date").alias("last_claim_date"),
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("reimbursement_amount").alias("total_reimbursement"),
    )
    return agg.select(
        "provider_id", "first_claim_date", "last_claim_date",
        F.datediff(F.lit(ctx.claims_as_of).cast("date"), F.col("first_claim_date")).alias("days_since_first_claim"),
        "total_claims", "total_reimbursement",
    )


def alerts_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerted providers and their claims per patient state.

    Claims are first reduced to (state, provider) counts — a map-side combined aggregate — so the hot
    provider never travels as raw rows; only then are the (small) alert rows joined on provider.
    """
    job = ClaimsJob(spark, source_dir)
    per_pair = job.clean_claims.groupBy(
        F.coalesce(F.col("beneficiary_state"), F.lit("UNKNOWN")).alias("beneficiary_state"), "provider_id"
    ).agg(F.count(F.lit(1)).alias("claims"))
    alerts = job.alerts.select("provider_id", "alert_severity")
    tagged = per_pair.join(alerts, "provider_id", "left")
    alerted = F.col("alert_severity").isNotNull()
    return tagged.groupBy("beneficiary_state").agg(
        F.count_if(alerted).alias("alerted_providers"),
        F.coalesce(F.sum(F.when(alerted, F.col("claims"))), F.lit(0)).cast("bigint").alias("alerted_claims"),
        F.sum("claims").cast("bigint").alias("all_claims"),
        F.count_if(F.col("alert_severity") == "critical").alias("critical_providers"),
    )


def provider_fraud_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud probability of every provider, learned from the labels of others."""
    job = ClaimsJob(spark, source_dir)
    labels = job.source("provider_labels").select(F.col("Provider").alias("provider_id"), (F.col("PotentialFraud") == "Yes").alias("is_fraud"))
    measures = [c for c in job.features.columns if c not in ("provider_id", "is_fraud")]
    profiles = job.features.drop("is_fraud").join(labels.groupBy("provider_id").agg(F.max("is_fraud").alias("is_fraud")), "provider_id", "left")
    scored = cross_fitted_probability(job.lake.checkpoint(profiles, "labelled_profiles"), "provider_id", "is_fraud", measures)
    return scored.select("provider_id", F.col("is_fraud").isNotNull().alias("is_labelled"), "is_fraud", "fraud_probability")
