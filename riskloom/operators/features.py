"""Provider behaviour profiles and all-provider (peer) statistics.

Sums and averages are one hash aggregate keyed by provider. The distinct counts first reduce the claims to one
narrow row per (provider, column, value), so a provider with a large share of all claims is spread over many tasks
and only its small counts meet in one.
Peer statistics are single-row aggregates used as scalar subqueries, never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.config import MODEL_FEATURES, ClaimsRules
from riskloom.functions.columns import safe_ratio

FEATURE_COLUMNS = [
    "provider_id", "total_claims", "unique_patients", "unique_physicians", "total_reimbursement",
    "avg_claim_amount", "avg_claim_duration_days", "avg_chronic_conditions", "distinct_diagnosis_codes",
    "distinct_procedure_codes", "total_inpatient_claims", "total_outpatient_claims", "duplicate_claim_ratio",
    "weekend_claim_ratio", "high_cost_procedure_ratio", "deceased_patient_claims", "reimbursement_per_patient",
    "is_fraud",
]


def fraud_labels(labels: DataFrame) -> DataFrame:
    """Provider → is_fraud; only the exact text ``Yes`` means fraud."""
    return labels.select(
        F.col("Provider").alias("provider_id"),
        F.coalesce(F.col("PotentialFraud") == "Yes", F.lit(False)).alias("label_fraud"),
    )


def label_counts(labels: DataFrame) -> DataFrame:
    """Labelled providers in total, as fraud and as not fraud, in one pass."""
    is_yes = F.coalesce(F.col("PotentialFraud") == "Yes", F.lit(False))
    return labels.agg(
        F.count(F.lit(1)).alias("total_providers"),
        F.count_if(is_yes).alias("fraud_providers"),
        F.count_if(~is_yes).alias("non_fraud_providers"),
    )


# Profile columns that count the distinct values of a claims column.
DISTINCT_COUNTS = {
    "unique_patients": "beneficiary_id", "unique_physicians": "attending_physician",
    "distinct_diagnosis_codes": "primary_diagnosis_code", "distinct_procedure_codes": "primary_procedure_code",
    "_distinct_claims": "claim_id",
}
CLAIMS_PER_TASK = 200_000


def distinct_values(clean_claims: DataFrame, claims_per_task: int = CLAIMS_PER_TASK) -> DataFrame:
    """Every (``provider_id``, ``kind``, ``value``) of the claims once; ``kind`` is the place in ``DISTINCT_COUNTS``.

    The claims are dealt out by their number and each part drops its own repeats, so that a value shared by very many
    claims of a provider travels as a few rows. What is left is dealt out once more by value. Both times there are as many
    tasks as there are parts of ``claims_per_task``, so the values that a task holds in memory stay as few however large the
    tables grow.
    """
    tasks = clean_claims.count() // claims_per_task + 1
    values = F.array(*[F.struct(F.lit(i).alias("kind"), F.col(c).alias("value")) for i, c in enumerate(DISTINCT_COUNTS.values())])
    part = F.pmod(F.xxhash64("claim_id"), F.lit(tasks)).cast("int")
    dealt = clean_claims.select("provider_id", *DISTINCT_COUNTS.values(), part.alias("part")).repartitionById(tasks, "part")
    narrow = dealt.select("part", "provider_id", F.inline(values)).where("value is not null").distinct().drop("part")
    return narrow.repartition(tasks, "provider_id", "kind", "value").distinct()


def distinct_counts(clean_claims: DataFrame, claims_per_task: int = CLAIMS_PER_TASK) -> DataFrame:
    """Provider → the exact ``DISTINCT_COUNTS`` over its claims."""
    seen = distinct_values(clean_claims, claims_per_task)
    return seen.groupBy("provider_id").agg(*[F.count_if(F.col("kind") == i).alias(name) for i, name in enumerate(DISTINCT_COUNTS)])


def _profile_aggregates(rules: ClaimsRules) -> list[Column]:
    rows = F.count(F.lit(1))
    high_cost = F.col("primary_procedure_code").isin(*rules.high_cost_codes)
    return [
        rows.alias("total_claims"),
        F.sum("reimbursement_amount").alias("total_reimbursement"),
        F.avg("reimbursement_amount").alias("avg_claim_amount"),
        F.avg("claim_duration_days").alias("avg_claim_duration_days"),
        F.avg("chronic_condition_count").alias("avg_chronic_conditions"),
        F.count_if(F.col("claim_type") == "inpatient").alias("total_inpatient_claims"),
        F.count_if(F.col("claim_type") == "outpatient").alias("total_outpatient_claims"),
        F.count_if(F.col("is_weekend_claim")).alias("_weekend_rows"),
        F.count_if(F.coalesce(high_cost, F.lit(False))).alias("_high_cost_rows"),
        F.count_if(F.col("is_deceased")).alias("deceased_patient_claims"),
    ]


def provider_features(clean_claims: DataFrame, labels: DataFrame, rules: ClaimsRules = ClaimsRules()) -> DataFrame:
    """One behaviour profile per provider, with its fraud label (no label → not fraud)."""
    sums = clean_claims.groupBy("provider_id").agg(*_profile_aggregates(rules))
    counts = distinct_counts(clean_claims).withColumnRenamed("provider_id", "_provider")
    agg = sums.join(counts, F.col("provider_id").eqNullSafe(F.col("_provider")), "left").fillna(0, list(DISTINCT_COUNTS))
    rows = F.col("total_claims")
    profile = agg.select(
        "provider_id", "total_claims", "unique_patients", "unique_physicians", "total_reimbursement",
        "avg_claim_amount", "avg_claim_duration_days", "avg_chronic_conditions", "distinct_diagnosis_codes",
        "distinct_procedure_codes", "total_inpatient_claims", "total_outpatient_claims",
        safe_ratio(rows - F.col("_distinct_claims"), rows).alias("duplicate_claim_ratio"),
        safe_ratio(F.col("_weekend_rows"), rows).alias("weekend_claim_ratio"),
        safe_ratio(F.col("_high_cost_rows"), rows).alias("high_cost_procedure_ratio"),
        "deceased_patient_claims",
        F.when(F.col("unique_patients") > 0, F.col("total_reimbursement") / F.col("unique_patients"))
        .otherwise(F.lit(0.0))
        .alias("reimbursement_per_patient"),
    )
    labelled = profile.join(fraud_labels(labels), "provider_id", "left")
    return labelled.select(
        *FEATURE_COLUMNS[:-1], F.coalesce(F.col("label_fraud"), F.lit(False)).alias("is_fraud")
    )


def approx_distinct_counts(clean_claims: DataFrame, log_buckets: int = 12) -> DataFrame:
    """Approximate distinct counts per provider (HyperLogLog sketches), exact claim count; no expand, one pass."""
    distinct = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, log_buckets)), F.lit(0))
    return clean_claims.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        distinct("beneficiary_id").alias("unique_patients"),
        distinct("attending_physician").alias("unique_physicians"),
        distinct("primary_diagnosis_code").alias("distinct_diagnosis_codes"),
        distinct("primary_procedure_code").alias("distinct_procedure_codes"),
    )


def peer_outlier_stats(features: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Mean and sample stddev of reimbursement per patient over providers, and the outlier cut."""
    stats = features.agg(
        F.count(F.lit(1)).alias("provider_count"),
        F.avg("reimbursement_per_patient").alias("mean_reimbursement_per_patient"),
        F.coalesce(F.stddev_samp("reimbursement_per_patient"), F.lit(0.0)).alias("stddev_reimbursement_per_patient"),
    )
    return stats.withColumn(
        "outlier_cut",
        F.col("mean_reimbursement_per_patient") + F.lit(sigmas) * F.col("stddev_reimbursement_per_patient"),
    )


def standardize(features: DataFrame, columns: tuple[str, ...] = MODEL_FEATURES, prefix: str = "z_") -> DataFrame:
    """Each feature with nulls as 0, centred on the all-provider mean and divided by the population stddev.

    A constant feature (stddev 0) is divided by 1. The means and deviations are scalar subqueries over
    one aggregate, so the rows never leave the executors.
    """
    filled = features.select("provider_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    stats = filled.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in columns],
    )
    out = [F.col("provider_id")]
    for c in columns:
        mean = stats.select(f"m_{c}").scalar()
        sd = stats.select(F.when(F.col(f"s_{c}") > 0, F.col(f"s_{c}")).otherwise(F.lit(1.0))).scalar()
        out.append(((F.col(c) - mean) / sd).alias(f"{prefix}{c}"))
    return filled.select(*out)


def peer_benchmark(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Each provider's key measures next to the all-provider means, with ratios to them."""
    peers = features.agg(
        F.avg("total_claims").alias("m_claims"),
        F.avg("avg_claim_amount").alias("m_amount"),
        F.avg("reimbursement_per_patient").alias("m_rpp"),
        F.avg("weekend_claim_ratio").alias("m_weekend"),
        F.avg("duplicate_claim_ratio").alias("m_dup"),
    )
    m_claims = peers.select("m_claims").scalar()
    m_amount = peers.select("m_amount").scalar()
    m_rpp = peers.select("m_rpp").scalar()
    m_weekend = peers.select("m_weekend").scalar()
    m_dup = peers.select("m_dup").scalar()
    joined = features.join(scores.select("provider_id", "risk_score", "alert_severity"), "provider_id", "left")
    return joined.select(
        "provider_id",
        "risk_score",
        "alert_severity",
        "total_claims",
        F.round(m_claims, 2).alias("peer_avg_total_claims"),
        F.round(F.col("total_claims") / F.greatest(m_claims, F.lit(0.001)), 2).alias("claims_vs_peer_ratio"),
        "avg_claim_amount",
        F.round(m_amount, 2).alias("peer_avg_claim_amount"),
        "reimbursement_per_patient",
        F.round(m_rpp, 2).alias("peer_avg_reimbursement_per_patient"),
        F.round(F.col("reimbursement_per_patient") / F.greatest(m_rpp, F.lit(0.001)), 2).alias(
            "reimbursement_vs_peer_ratio"
        ),
        "weekend_claim_ratio",
        F.round(m_weekend, 4).alias("peer_avg_weekend_ratio"),
        "duplicate_claim_ratio",
        F.round(m_dup, 4).alias("peer_avg_duplicate_ratio"),
    )


def amount_vs_peer(features: DataFrame) -> DataFrame:
    """Average claim amount per provider against the all-provider mean of that average."""
    mean = features.select(F.avg("avg_claim_amount")).scalar()
    return features.select(
        "provider_id",
        "avg_claim_amount",
        mean.alias("peer_avg_claim_amount"),
        F.round(F.col("avg_claim_amount") / F.greatest(mean, F.lit(0.001)), 2).alias("amount_vs_peer_ratio"),
    )


def primary_state(clean_claims: DataFrame) -> DataFrame:
    """Provider → the patient state holding most of its claims (ties go to the smaller state code).

    Claims are first reduced to (provider, state) counts, a map-side combined aggregate, so a provider or
    state with a large share of all claims never moves as raw rows; the choice per provider is then a
    ``min`` over a handful of (−claims, state) structs.
    """
    pairs = clean_claims.groupBy(
        "provider_id", F.coalesce(F.col("beneficiary_state"), F.lit("UNKNOWN")).alias("state")
    ).agg(F.count(F.lit(1)).alias("claims"))
    best = F.min(F.struct((-F.col("claims")).alias("neg_claims"), F.col("state").alias("state")))
    return pairs.groupBy("provider_id").agg(best.getField("state").alias("primary_state"))


def state_peer_benchmark(features: DataFrame, clean_claims: DataFrame) -> DataFrame:
    """Each provider's key measures against the mean of providers sharing its primary patient state.

    The per-state means are a grouped aggregate (partial sums per task, so a state with a third of all
    providers is combined before the shuffle) joined back on the state; no window over a state partition.
    """
    prof = features.join(primary_state(clean_claims), "provider_id", "left").withColumn(
        "primary_state", F.coalesce(F.col("primary_state"), F.lit("UNKNOWN"))
    )
    peers = prof.groupBy("primary_state").agg(
        F.count(F.lit(1)).alias("state_providers"),
        F.avg("total_claims").alias("s_claims"),
        F.avg("avg_claim_amount").alias("s_amount"),
        F.avg("reimbursement_per_patient").alias("s_rpp"),
        F.avg("weekend_claim_ratio").alias("s_weekend"),
    )
    joined = prof.join(peers, "primary_state", "left")
    return joined.select(
        "provider_id",
        "primary_state",
        "state_providers",
        "total_claims",
        F.round("s_claims", 2).alias("state_avg_total_claims"),
        F.round(F.col("total_claims") / F.greatest(F.col("s_claims"), F.lit(0.001)), 2).alias("claims_vs_state_ratio"),
        "avg_claim_amount",
        F.round("s_amount", 2).alias("state_avg_claim_amount"),
        F.round(F.col("avg_claim_amount") / F.greatest(F.col("s_amount"), F.lit(0.001)), 2).alias("amount_vs_state_ratio"),
        "reimbursement_per_patient",
        F.round("s_rpp", 2).alias("state_avg_reimbursement_per_patient"),
        F.round(F.col("reimbursement_per_patient") / F.greatest(F.col("s_rpp"), F.lit(0.001)), 2).alias(
            "reimbursement_vs_state_ratio"
        ),
        "weekend_claim_ratio",
        F.round("s_weekend", 4).alias("state_avg_weekend_ratio"),
    )
