"""Claims that arrive in deliveries: the stored claims and provider profiles grow, and flags and alerts are compared before and after."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import ClaimsRules
from riskloom.functions.columns import iso_date, severity_rank
from riskloom.operators import features as FE, rules as R
from riskloom.plans.claims import ClaimsJob
from riskloom.sinks.lake import Lake
from riskloom.sources.tables import read_table


class ClaimsStore:
    """Clean claims by delivery, and the provider profiles after each of them.

    A delivery adds its own claims and the new profiles of its providers; nothing stored before is written again.
    """

    CLAIMS = "silver/claims_by_delivery"
    FEATURES = "silver/provider_features_by_delivery"
    DELIVERIES = "silver/claims_deliveries"

    def __init__(self, lake: Lake, labels: DataFrame, rules: ClaimsRules = ClaimsRules()):
        self.lake = lake
        self.labels = labels
        self.rules = rules

    def add(self, delivery: str, claims: DataFrame) -> int:
        """Store a delivery and return its number. One that is known by name changes nothing.

        The delivery is noted last, so one that failed on the way is repeated as a whole.
        """
        number = self.lake.next_run(self.DELIVERIES)
        if number:
            known = self.lake.read(self.DELIVERIES).where(F.col("delivery") == delivery).first()
            if known:
                return known["run"]
        self.lake.put(claims, self.CLAIMS, number)
        stored = self.lake.read(self.CLAIMS).where(F.col("run") <= number)
        touched = stored.where(F.col("run") == number).select("provider_id").distinct()
        changed = stored.drop("run").join(touched, "provider_id", "left_semi") if number else stored.drop("run")
        self.lake.put(FE.provider_features(changed, self.labels, self.rules), self.FEATURES, number)
        self.lake.put(self.lake.spark.range(1).select(F.lit(delivery).alias("delivery")), self.DELIVERIES, number)
        return number

    def features(self, number: int) -> DataFrame:
        """The profile of every provider as of delivery ``number``."""
        stored = self.lake.read(self.FEATURES).where(F.col("run") <= number)
        latest = stored.groupBy("provider_id").agg(F.max("run").alias("run"))
        return stored.join(latest, ["provider_id", "run"]).drop("run")

    def flags(self, number: int) -> DataFrame:
        """``provider_id`` and the list of its ``flags`` as of delivery ``number``."""
        flagged = R.apply_rule_flags(self.features(number), self.rules)
        return flagged.select("provider_id", flag_names().alias("flags"))


def flag_names() -> Column:
    """The names of a provider's true flags, in report order."""
    return F.array_compact(F.array(*[F.when(F.col(f), F.lit(f.removeprefix("flag_"))) for f in R.FLAG_ORDER]))


def claims_new_delivery(spark: SparkSession, source_dir: str, delivery_start: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Add the claims since ``delivery_start`` to the earlier ones; the providers they belong to or whose flags they change.

    The spread over all providers is part of a rule, so flags of providers without new claims may change too.
    """
    job = ClaimsJob(spark, source_dir)
    store = ClaimsStore(job.lake, job.source("provider_labels"), job.rules)
    arrived = F.coalesce(F.col("claim_start_date") >= F.lit(delivery_start), F.lit(False))
    earlier = store.add(f"before {delivery_start}", job.clean_claims.where(~arrived))
    latest = store.add(f"from {delivery_start}", job.clean_claims.where(arrived))
    new = job.lake.read(store.CLAIMS).where(F.col("run") == latest).groupBy("provider_id").agg(F.count("*").alias("new_claims"))
    before, after = (store.flags(n).withColumnRenamed("flags", name) for n, name in ((earlier, "flags_before"), (latest, "flags_after")))
    compared = after.join(before, "provider_id", "left").join(new, "provider_id", "left").na.fill(0, ["new_claims"])
    return compared.where((F.col("new_claims") > 0) | ~F.col("flags_before").eqNullSafe(F.col("flags_after"))).select(
        "provider_id", "new_claims", "flags_before", "flags_after")


class AlertHistory:
    """The alerts of every run of the claims job in a lasting lake."""

    ALERTS = "gold/alerts_by_run"
    RUNS = "gold/alert_runs"
    FIGURES = ("alert_severity", "risk_score", "priority_rank")

    def __init__(self, lake: Lake):
        self.lake = lake

    def add(self, alerts: DataFrame) -> int:
        """Store the alerts of a run, also where there are none, and return its number. The run is noted last."""
        number = self.lake.next_run(self.RUNS)
        self.lake.put(alerts.select("provider_id", *self.FIGURES, "top_reasons"), self.ALERTS, number)
        self.lake.put(self.lake.spark.range(1), self.RUNS, number)
        return number

    def changes(self, number: int) -> DataFrame:
        """Alerts of run ``number`` that are ``new``, ``raised``, ``lowered`` or ``gone`` since the run before it.

        One row per provider, with both severities, scores and ranks. ``top_reasons`` are the latest ones known. All alerts
        of the first run are new.
        """
        stored = self.lake.read(self.ALERTS)
        side = lambda run, suffix: stored.where(F.col("run") == run).drop("run").withColumnsRenamed(
            {c: f"{c}_{suffix}" for c in (*self.FIGURES, "top_reasons")})
        both = side(number - 1, "before").join(side(number, "after"), "provider_id", "full")
        before, after = F.col("alert_severity_before"), F.col("alert_severity_after")
        change = (
            F.when(before.isNull(), "new").when(after.isNull(), "gone")
            .when(severity_rank(after) < severity_rank(before), "raised").when(severity_rank(after) > severity_rank(before), "lowered")
        )
        return both.withColumn("change", change).where("change is not null").select(
            "provider_id", "change", *[f"{c}_{s}" for c in self.FIGURES for s in ("before", "after")],
            F.coalesce("top_reasons_after", "top_reasons_before").alias("top_reasons"))


def alert_changes_by_run(spark: SparkSession, source_dir: str, delivery_start: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """What investigators have to take up or drop after a delivery: alerts that differ from the run before it.

    The first run sees the claims before ``delivery_start``, the second one all.
    """
    def earlier(session: SparkSession, folder: str, name: str) -> DataFrame:
        rows = read_table(session, folder, name)
        arrived = iso_date("ClaimStartDt") >= F.lit(delivery_start)
        return rows.where(~F.coalesce(arrived, F.lit(False))) if name.endswith("_claims") else rows

    latest = ClaimsJob(spark, source_dir)
    history = AlertHistory(latest.lake)
    history.add(ClaimsJob(spark, source_dir, reader=earlier).alerts)
    return history.changes(history.add(latest.alerts))
