"""Providers' billing against others with the same diagnoses, against their own past, and the thresholds of fraud rules."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = "decimal(38,6)"


def case_mix(claims: DataFrame) -> DataFrame:
    """What each provider is paid against the mean that all others are paid for the same claim type and primary diagnosis.

    Claims that nobody else has the diagnosis of are left out. Sums are decimal, so taking a provider's own amounts out of
    the total leaves exactly the others'.
    """
    diagnosis = ["claim_type", "primary_diagnosis_code"]
    own = claims.where("primary_diagnosis_code not in ('', 'NA')").groupBy("provider_id", *diagnosis).agg(
        F.count("*").alias("claims"), F.sum(F.col("reimbursement_amount").cast("decimal(28,6)")).alias("paid"))
    every = own.groupBy(*diagnosis).agg(F.sum("claims").alias("all_claims"), F.sum("paid").cast(EXACT).alias("all_paid"))
    others = F.col("all_claims") - F.col("claims")
    mean = (F.col("all_paid") - F.coalesce("paid", F.lit(0))).cast("double") / others
    return own.join(every, diagnosis).where(others > 0).groupBy("provider_id").agg(
        F.sum("claims").alias("comparable_claims"), F.sum("paid").cast("double").alias("paid_amount"), F.sum(mean * F.col("claims")).alias("expected_amount"),
    ).withColumn("paid_ratio", F.try_divide("paid_amount", "expected_amount"))


def billing_spikes(claims: DataFrame, months: int = 6, sigmas: float = 3.0) -> DataFrame:
    """Months in which a provider bills more than its mean of all earlier months by ``sigmas`` sample standard deviations.

    A month without claims counts as 0. The first ``months`` months of a provider are history only.
    """
    month = F.trunc("claim_start_date", "month")
    billed = claims.where("claim_start_date is not null").groupBy("provider_id", month.alias("month")).agg(
        F.count("*").alias("claims"), F.sum("reimbursement_amount").alias("amount"))
    span = billed.groupBy("provider_id").agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months"))
    dense = span.select("provider_id", F.explode("months").alias("month")).join(billed, ["provider_id", "month"], "left").na.fill(0, ["claims", "amount"])
    before = Window.partitionBy("provider_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    past = dense.select(
        "*", F.count("*").over(before).alias("past"), F.avg("amount").over(before).alias("usual_amount"),
        F.stddev_samp("amount").over(before).alias("usual_spread"), F.max("amount").over(before).alias("highest"))
    # An amount that was reached before and never differed is no spike, whatever the rounding of its mean.
    steady = (F.col("usual_spread") == 0) & (F.col("amount") == F.col("highest"))
    spike = (F.col("claims") > 0) & (F.col("past") >= months) & (F.col("amount") > F.col("usual_amount") + sigmas * F.col("usual_spread")) & ~steady
    return past.where(spike).select("provider_id", "month", "claims", "amount", "usual_amount", "usual_spread")


def best_thresholds(measured: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per ``pattern`` the threshold on ``measure`` with the highest F1 against ``is_fraud``, beside the ``current`` one.

    Rows above a threshold are flagged. Every value that occurs is tried, and on ties the highest wins. Values are cut into
    ranges by a distributed sort, and only the ranges' totals are summed in one place.
    """
    fraud, honest = F.count_if("is_fraud"), F.count_if(~F.col("is_fraud"))
    values = measured.groupBy("pattern", "current", F.col("measure").alias("threshold")).agg(fraud.alias("fraud"), honest.alias("honest"))
    current = measured.groupBy("pattern", "current").agg(F.lit(0).cast("long").alias("fraud"), F.lit(0).cast("long").alias("honest"))
    tried = values.unionByName(current.withColumn("threshold", F.col("current"))).groupBy("pattern", "current", "threshold").agg(
        F.sum("fraud").alias("fraud"), F.sum("honest").alias("honest"))
    placed = materialize(tried.repartitionByRange(F.col("pattern"), F.col("threshold")).withColumn("part", F.spark_partition_id()))
    ranges = placed.groupBy("pattern", "part").agg(F.sum("fraud").alias("part_fraud"), F.sum("honest").alias("part_honest"))
    later = Window.partitionBy("pattern").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("pattern")
    above = lambda c: F.coalesce(F.sum(c).over(later), F.lit(0))
    ranges = ranges.select("pattern", "part", above("part_fraud").alias("later_fraud"), above("part_honest").alias("later_honest"), F.sum("part_fraud").over(whole).alias("all_fraud"))
    higher = Window.partitionBy("pattern", "part").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, -1)
    flagged = lambda c: F.coalesce(F.sum(c).over(higher), F.lit(0)) + F.col(f"later_{c}")
    counted = placed.join(ranges, ["pattern", "part"]).select("*", flagged("fraud").alias("tp"), flagged("honest").alias("fp"))
    ratio = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
    tp, fp = F.col("tp"), F.col("fp")
    scored = counted.withColumn("f1", ratio(2 * tp, tp + fp + F.col("all_fraud")))
    best = F.max(F.struct("f1", "threshold", ratio(tp, tp + fp).alias("precision"), ratio(tp, F.col("all_fraud")).alias("recall")))
    return scored.groupBy("pattern").agg(
        F.first("current").alias("current_threshold"), F.max(F.when(F.col("threshold") == F.col("current"), F.col("f1"))).alias("current_f1"), best.alias("best"),
    ).select("pattern", "current_threshold", "current_f1", F.col("best.threshold").alias("best_threshold"), F.col("best.f1").alias("best_f1"),
             F.col("best.precision").alias("best_precision"), F.col("best.recall").alias("best_recall"))


def rule_measures(features: DataFrame, limits: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row per provider and rule: ``pattern``, ``measure``, ``current`` threshold and ``is_fraud``."""
    each = F.explode(F.array(*[F.struct(
        F.lit(name).alias("pattern"), measure.cast("double").alias("measure"), limit.cast("double").alias("current")) for name, (measure, limit) in limits.items()]))
    return features.select("is_fraud", each.alias("m")).select("m.*", "is_fraud")
