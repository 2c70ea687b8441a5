"""Explainable provider fraud rules: six flags, their count, severity, label and reasons text.

Rules are data: each entry names a flag, its condition and the reason phrase shown to investigators,
so adding a rule is one list entry. All evaluation is Column arithmetic on the provider profile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import ClaimsRules
from riskloom.operators.features import peer_outlier_stats


@dataclass(frozen=True)
class Rule:
    flag: str                 # output column name
    pattern: str              # short name for tallies
    condition: Column         # strict comparison on the profile
    reason: Column            # phrase used in top_reasons when the flag is true


def _ratio_text(c: str) -> Column:
    return F.round(F.col(c), 2).cast("string")


def provider_rules(rules: ClaimsRules, outlier_cut: Column) -> list[Rule]:
    """The six rules in the order their reasons are listed."""
    return [
        Rule(
            "flag_deceased_billing", "deceased_billing",
            F.col("deceased_patient_claims") > 0,
            F.concat(
                F.lit("Deceased patient billing detected ("),
                F.col("deceased_patient_claims").cast("string"),
                F.lit(" claims after date of death)"),
            ),
        ),
        Rule(
            "flag_duplicate_claims", "duplicate_claims",
            F.col("duplicate_claim_ratio") > rules.duplicate_ratio,
            F.concat(
                F.lit("Duplicate claim ratio "), _ratio_text("duplicate_claim_ratio"),
                F.lit(f" above threshold {rules.duplicate_ratio}"),
            ),
        ),
        Rule(
            "flag_high_volume", "high_volume",
            F.col("total_claims") > F.lit(rules.claims_per_patient) * F.col("unique_patients"),
            F.concat(
                F.lit("Claim volume "), F.col("total_claims").cast("string"),
                F.lit(" exceeds expected maximum for "), F.col("unique_patients").cast("string"), F.lit(" patients"),
            ),
        ),
        Rule(
            "flag_upcoding", "upcoding",
            F.col("high_cost_procedure_ratio") > rules.high_cost_ratio,
            F.concat(
                F.lit("High cost procedure ratio "), _ratio_text("high_cost_procedure_ratio"),
                F.lit(f" above threshold {rules.high_cost_ratio}"),
            ),
        ),
        Rule(
            "flag_weekend_billing", "weekend_billing",
            F.col("weekend_claim_ratio") > rules.weekend_ratio,
            F.concat(
                F.lit("Weekend claim ratio "), _ratio_text("weekend_claim_ratio"),
                F.lit(f" above threshold {rules.weekend_ratio}"),
            ),
        ),
        Rule(
            "flag_high_reimbursement", "high_reimbursement",
            F.col("reimbursement_per_patient") > outlier_cut,
            F.lit("High reimbursement per patient vs peer group"),
        ),
    ]


FLAG_ORDER = [
    "flag_duplicate_claims", "flag_deceased_billing", "flag_high_volume",
    "flag_upcoding", "flag_weekend_billing", "flag_high_reimbursement",
]


def outlier_cut(features: DataFrame, rules: ClaimsRules) -> Column:
    """mean + k × sample stddev of reimbursement per patient, as a scalar subquery."""
    return peer_outlier_stats(features, rules.reimbursement_sigmas).select("outlier_cut").scalar()


def apply_rule_flags(features: DataFrame, rules: ClaimsRules = ClaimsRules()) -> DataFrame:
    """Profile plus the six flags, their count and the reasons text."""
    rule_list = provider_rules(rules, outlier_cut(features, rules))
    flags = {r.flag: F.coalesce(r.condition, F.lit(False)) for r in rule_list}
    flagged = features.select("*", *[flags[f].alias(f) for f in FLAG_ORDER])
    count = sum((F.col(f).cast("int") for f in FLAG_ORDER), F.lit(0))
    reasons = F.concat_ws(", ", *[F.when(F.col(r.flag), r.reason) for r in rule_list])
    return flagged.withColumn("anomaly_count", count.cast("int")).withColumn("top_reasons", reasons)


def pattern_counts(flags: DataFrame, rules: ClaimsRules = ClaimsRules()) -> DataFrame:
    """Providers tripping each rule, one row per rule, from a single aggregate over the flags."""
    names = [(r.flag, r.pattern) for r in provider_rules(rules, F.lit(0.0))]
    names.sort(key=lambda fp: FLAG_ORDER.index(fp[0]))
    totals = flags.agg(
        F.count(F.lit(1)).alias("_all"), *[F.count_if(F.col(f)).alias(p) for f, p in names]
    )
    stacked = totals.select(
        "_all",
        F.explode(F.array(*[F.struct(F.lit(p).alias("pattern"), F.col(p).alias("providers")) for _, p in names])).alias("r"),
    )
    return stacked.select(
        "r.pattern",
        "r.providers",
        F.coalesce(F.round(F.try_divide(F.col("r.providers").cast("double"), F.col("_all")), 4), F.lit(0.0)).alias("share"),
    )


def provider_severity(score: Column, count: Column, rules: ClaimsRules = ClaimsRules()) -> Column:
    """critical / high / medium / none from the risk score and the flag count."""
    return (
        F.when((score >= rules.critical_score) & (count >= 2), "critical")
        .when((score >= rules.high_score) | (count >= 2), "high")
        .when((score >= rules.medium_score) | (count == 1), "medium")
        .otherwise("none")
    )


def risk_label(severity: Column) -> Column:
    return (
        F.when(severity == "critical", "Critical")
        .when(severity == "high", "High")
        .when(severity == "medium", "Medium")
        .otherwise("Low")
    )
