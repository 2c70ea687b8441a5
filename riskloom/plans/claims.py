"""The claims fraud job: land → clean → profile → score → publish.

``ClaimsJob`` builds each layer once per run and persists it in the lake; later layers read the written
copy, so no stage is recomputed by the several outputs that use it, and an executor lost late in the
run only repeats work since the last written layer. Each public function takes ``(spark, source_dir)``
and returns the named result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from riskloom.config import MODEL_FEATURES, ClaimsRules, ForestParams, RunContext
from riskloom.functions.columns import stable_id
from riskloom.operators import claims as C
from riskloom.operators import evaluation, features as FE, iforest, ranking, rules as R
from riskloom.sinks.lake import Lake
from riskloom.sources.tables import CLAIMS_SOURCES, INPATIENT_COLUMNS, OUTPATIENT_COLUMNS, missing_columns, read_table

log = logging.getLogger(__name__)

RISK_COLUMNS = [
    "provider_id", "risk_score", "risk_label", *R.FLAG_ORDER, "anomaly_count", "alert_severity",
    "top_reasons", "is_fraud", "precision", "recall", "f1_score", "roc_auc",
]
ALERT_COLUMNS = [
    "alert_id", "provider_id", "priority_rank", "alert_severity", "risk_score", "top_reasons",
    "anomaly_count", "is_fraud", "alert_timestamp",
]
QUEUE_COLUMNS = [
    "queue_id", "provider_id", "priority_rank", "alert_severity", "risk_score", "top_reasons", "anomaly_count",
    "total_claims", "total_reimbursement", "unique_patients", "is_fraud", "status", "assigned_to", "queue_timestamp",
]


class ClaimsJob:
    """One run of the claims job over a folder of delivered tables; ``reader`` may be ``read_csv_table``."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        lake: Lake | None = None,
        ctx: RunContext | None = None,
        rules: ClaimsRules = ClaimsRules(),
        forest: ForestParams = ForestParams(),
        strict_dates: bool = False,
        reader: Callable[[SparkSession, str, str], DataFrame] = read_table,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.lake = lake or Lake.for_run(spark, "claims")
        self.ctx = ctx or RunContext()
        self.rules = rules
        self.forest_params = forest
        self.strict_dates = strict_dates
        self.reader = reader

    # ---- sources -------------------------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        return self.reader(self.spark, self.source_dir, name)

    @property
    def run_ts(self):
        return F.lit(self.ctx.run_ts).cast("timestamp")

    # ---- raw layer -----------------------------------------------------------------------------
    @cached_property
    def landing(self) -> DataFrame:
        """Check every source's columns first, then land each one unchanged plus ``load_timestamp``."""
        frames = {name: self.source(name) for name in CLAIMS_SOURCES}
        missing = {name: missing_columns(df, CLAIMS_SOURCES[name]) for name, df in frames.items()}
        bad = {k: v for k, v in missing.items() if v}
        if bad:
            raise ValueError(f"sources missing expected columns: {bad}")
        rows = []
        for name, df in frames.items():
            landed = self.lake.overwrite(df.withColumn("load_timestamp", self.run_ts), f"raw/{name}")
            rows.append((name, landed.count(), missing[name], self.ctx.run_ts))
        schema = StructType([
            StructField("table_name", StringType()),
            StructField("row_count", LongType()),
            StructField("missing_columns", ArrayType(StringType())),
            StructField("loaded_at", TimestampType()),
        ])
        return self.spark.createDataFrame(rows, schema)

    # ---- clean layer ---------------------------------------------------------------------------
    def date_violations(self) -> DataFrame:
        inp = C.date_violations(
            self.source("inpatient_claims"), "inpatient", ["ClaimStartDt", "ClaimEndDt", "AdmissionDt", "DischargeDt"]
        )
        out = C.date_violations(self.source("outpatient_claims"), "outpatient", ["ClaimStartDt", "ClaimEndDt"])
        return inp.unionByName(out)

    def clean_claims_plan(self) -> DataFrame:
        return C.build_clean_claims(
            self.source("inpatient_claims"),
            self.source("outpatient_claims"),
            self.source("beneficiaries"),
            self.ctx.claims_as_of,
            materialize=lambda patients: self.lake.checkpoint(patients, "patients"),
        )

    @cached_property
    def clean_claims(self) -> DataFrame:
        if self.strict_dates and not self.date_violations().isEmpty():
            raise ValueError("raw claims hold date values that are not real yyyy-MM-dd dates")
        return self.lake.overwrite(self.clean_claims_plan(), "silver/claims_enriched")

    # ---- features ------------------------------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        plan = FE.provider_features(self.clean_claims, self.source("provider_labels"), self.rules)
        return self.lake.overwrite(plan, "silver/provider_features")

    @cached_property
    def flags(self) -> DataFrame:
        return R.apply_rule_flags(self.features, self.rules)

    # ---- model ---------------------------------------------------------------------------------
    @cached_property
    def standardized(self) -> DataFrame:
        return self.lake.checkpoint(FE.standardize(self.features), "standardized")

    @cached_property
    def forest_scores(self) -> DataFrame:
        z = [f"z_{c}" for c in MODEL_FEATURES]
        forest = iforest.fit_forest(self.standardized, "provider_id", z, self.forest_params)
        raw = self.lake.checkpoint(iforest.score_forest(self.standardized, "provider_id", z, forest), "forest_raw")
        scaled = iforest.min_max_scale(raw, "anomaly_score", "risk_score").withColumn(
            "predicted_fraud", F.col("risk_score") >= F.lit(1.0 - self.forest_params.contamination)
        )
        return self.lake.checkpoint(scaled, "forest_scores")

    # ---- gold ----------------------------------------------------------------------------------
    @cached_property
    def risk_scores(self) -> DataFrame:
        scored = self.flags.join(self.forest_scores.select("provider_id", "risk_score", "predicted_fraud"), "provider_id")
        conf = evaluation.confusion_metrics(scored, F.col("predicted_fraud"), F.col("is_fraud"))
        auc = evaluation.roc_auc(scored, F.col("risk_score"), F.col("is_fraud"))
        severity = R.provider_severity(F.col("risk_score"), F.col("anomaly_count"), self.rules)
        out = scored.withColumn("alert_severity", severity).select(
            "provider_id", "risk_score", R.risk_label(F.col("alert_severity")).alias("risk_label"),
            *R.FLAG_ORDER, "anomaly_count", "alert_severity", "top_reasons", "is_fraud",
            conf.select("precision").scalar().alias("precision"),
            conf.select("recall").scalar().alias("recall"),
            conf.select("f1_score").scalar().alias("f1_score"),
            auc.select("roc_auc").scalar().alias("roc_auc"),
            self.run_ts.alias("scored_timestamp"),
        )
        return self.lake.overwrite(out, "gold/provider_risk_scores")

    @cached_property
    def alerts(self) -> DataFrame:
        alerted = self.risk_scores.where(F.col("alert_severity") != "none")
        ranked = ranking.dense_priority_rank(
            alerted, "risk_score", "provider_id", materialize=lambda d: self.lake.checkpoint(d, "alerts_placed")
        )
        out = ranked.select(
            stable_id(F.lit("alert"), "provider_id").alias("alert_id"),
            "provider_id", "priority_rank", "alert_severity", "risk_score", "top_reasons",
            "anomaly_count", "is_fraud", self.run_ts.alias("alert_timestamp"),
        )
        return self.lake.overwrite(out, "gold/fraud_alerts")

    @cached_property
    def work_queue(self) -> DataFrame:
        figures = self.features.select("provider_id", "total_claims", "total_reimbursement", "unique_patients")
        out = self.alerts.join(figures, "provider_id", "left").select(
            F.col("alert_id").alias("queue_id"),
            "provider_id", "priority_rank", "alert_severity", "risk_score", "top_reasons", "anomaly_count",
            "total_claims", "total_reimbursement", "unique_patients", "is_fraud",
            F.lit("open").alias("status"), F.lit(None).cast("string").alias("assigned_to"),
            self.run_ts.alias("queue_timestamp"),
        )
        return self.lake.overwrite(out, "gold/investigator_work_queue")

    @cached_property
    def peer_benchmark(self) -> DataFrame:
        return self.lake.overwrite(FE.peer_benchmark(self.features, self.risk_scores), "gold/provider_peer_benchmark")

    def run(self) -> DataFrame:
        """The whole job; returns one row per published table with its row count."""
        self.landing.collect()
        outputs = {
            "silver/claims_enriched": self.clean_claims,
            "silver/provider_features": self.features,
            "gold/provider_risk_scores": self.risk_scores,
            "gold/fraud_alerts": self.alerts,
            "gold/provider_peer_benchmark": self.peer_benchmark,
            "gold/investigator_work_queue": self.work_queue,
        }
        tallies = self.risk_scores.groupBy("alert_severity").count().collect()
        log.info("provider severities: %s", {r["alert_severity"]: r["count"] for r in tallies})
        rows = [(name, df.count()) for name, df in outputs.items()]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---- query functions: (spark, source_dir) -> DataFrame -------------------------------------------

def claims_raw_landing(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Land the four claims sources as text tables with a load stamp; one audit row per source."""
    ctx = RunContext(run_ts=run_ts) if run_ts else RunContext()
    return ClaimsJob(spark, source_dir, ctx=ctx).landing


def claims_clean(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Typed claims of both sources with the patient attached; written to the clean layer."""
    ctx = RunContext(claims_as_of=as_of) if as_of else RunContext()
    return ClaimsJob(spark, source_dir, ctx=ctx).clean_claims.select(*C.CLEAN_COLUMNS)


def provider_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One behaviour profile per provider with its fraud label."""
    return ClaimsJob(spark, source_dir).features.select(*FE.FEATURE_COLUMNS)


def provider_rule_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six rule flags per provider and their count."""
    return ClaimsJob(spark, source_dir).flags.select("provider_id", *R.FLAG_ORDER, "anomaly_count")


def provider_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable reasons text per provider."""
    return ClaimsJob(spark, source_dir).flags.select("provider_id", "top_reasons")


def provider_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Isolation-forest risk score, severity, label, reasons and accuracy figures per provider."""
    return ClaimsJob(spark, source_dir).risk_scores.select(*RISK_COLUMNS)


def fraud_alerts(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Ranked alerts: providers whose severity is not none."""
    ctx = RunContext(run_ts=run_ts) if run_ts else RunContext()
    return ClaimsJob(spark, source_dir, ctx=ctx).alerts.select(*ALERT_COLUMNS)


def peer_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key measures per provider against the all-provider means."""
    return ClaimsJob(spark, source_dir).peer_benchmark


def investigator_work_queue(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """One open work item per alert."""
    ctx = RunContext(run_ts=run_ts) if run_ts else RunContext()
    return ClaimsJob(spark, source_dir, ctx=ctx).work_queue.select(*QUEUE_COLUMNS)


def claims_fraud_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole claims job; one row per published table with its row count."""
    return ClaimsJob(spark, source_dir).run()


def fraud_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled providers in total, as fraud and as not fraud."""
    return FE.label_counts(read_table(spark, source_dir, "provider_labels"))


def peer_outlier_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, sample stddev and outlier cut of reimbursement per patient over providers."""
    job = ClaimsJob(spark, source_dir)
    return FE.peer_outlier_stats(job.features, job.rules.reimbursement_sigmas)


def provider_distinct_counts_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct patients, physicians and codes per provider, in one pass without expand."""
    return FE.approx_distinct_counts(ClaimsJob(spark, source_dir).clean_claims_plan())


def feature_standardization(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten model features of every provider standardised to mean 0, unit spread."""
    return ClaimsJob(spark, source_dir).standardized


def isolation_forest_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Isolation-forest anomaly score per provider, scaled to 0–1, with the predicted class."""
    return ClaimsJob(spark, source_dir).forest_scores.select(
        "provider_id", "anomaly_score", "risk_score", "predicted_fraud"
    )


def rule_flag_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall, F1 and ROC-AUC of the rule flags against the fraud labels."""
    flags = ClaimsJob(spark, source_dir).flags
    conf = evaluation.confusion_metrics(flags, F.col("anomaly_count") >= 1, F.col("is_fraud"))
    auc = evaluation.roc_auc(flags, F.col("anomaly_count"), F.col("is_fraud"))
    return conf.select(
        "true_positives", "false_positives", "false_negatives", "true_negatives",
        "precision", "recall", "f1_score", auc.select("roc_auc").scalar().alias("roc_auc"),
    )


def provider_amount_vs_peer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average claim amount per provider against the all-provider mean."""
    return FE.amount_vs_peer(ClaimsJob(spark, source_dir).features)


def provider_peer_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provider measures against the mean of providers whose patients mostly live in the same state."""
    job = ClaimsJob(spark, source_dir)
    return FE.state_peer_benchmark(job.features, job.clean_claims)


def claim_code_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """All diagnosis and procedure codes of each claim row as lists."""
    inp = C.code_arrays(read_table(spark, source_dir, "inpatient_claims"), "inpatient")
    out = C.code_arrays(read_table(spark, source_dir, "outpatient_claims"), "outpatient")
    return inp.unionByName(out)


def claims_date_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw date value that is not an exact, real yyyy-MM-dd date."""
    return ClaimsJob(spark, source_dir).date_violations()


def claims_union_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient rows appended onto outpatient rows by column name, the schema widened.

    The outpatient rows are written first; the inpatient rows are appended with their extra columns and
    the table is read back with schema merging, so the older rows show the new columns as null.
    """
    lake = Lake.for_run(spark, "claims")
    table = "raw/claims_union"
    outp = read_table(spark, source_dir, "outpatient_claims").select(F.lit("outpatient").alias("source"), *OUTPATIENT_COLUMNS)
    inp = read_table(spark, source_dir, "inpatient_claims").select(F.lit("inpatient").alias("source"), *INPATIENT_COLUMNS)
    lake.overwrite(outp, table)
    merged = lake.append(inp, table)
    extra = [c for c in INPATIENT_COLUMNS if c not in OUTPATIENT_COLUMNS]
    return merged.select("source", *OUTPATIENT_COLUMNS, *extra)


def claims_layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per claims layer against what the previous layer leads one to expect."""
    job = ClaimsJob(spark, source_dir)
    raw_in = job.source("inpatient_claims").select(F.count(F.lit(1))).scalar()
    raw_out = job.source("outpatient_claims").select(F.count(F.lit(1))).scalar()
    clean = job.clean_claims.select(F.count(F.lit(1)).alias("n"), F.count_distinct("provider_id").alias("p"))
    feats = job.features.select(F.count(F.lit(1))).scalar()
    rows = clean.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw_inpatient").alias("layer"), raw_in.alias("rows"), raw_in.alias("expected")),
                F.struct(F.lit("raw_outpatient").alias("layer"), raw_out.alias("rows"), raw_out.alias("expected")),
                F.struct(F.lit("clean_claims").alias("layer"), F.col("n").alias("rows"), (raw_in + raw_out).alias("expected")),
                F.struct(F.lit("provider_features").alias("layer"), feats.alias("rows"), F.col("p").alias("expected")),
            )
        ).alias("l")
    ).select("l.layer", "l.rows", "l.expected")
    return rows.withColumn("dropped", F.col("rows") < F.col("expected"))
