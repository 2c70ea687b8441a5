"""Validity rules for raw filings and the quarantine record of rows that fail them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import blank

WIDE_REQUIRED = ["ingestion_id", "company_name", "cik", "filing_type", "filed_date"]


def is_valid(df_cols: dict[str, Column] | None = None) -> Column:
    """ingestion_id present, filing_type present and not blank, filed_date present (empty text counts)."""
    return F.coalesce(
        F.col("ingestion_id").isNotNull() & ~blank(F.col("filing_type")) & F.col("filed_date").isNotNull(),
        F.lit(False),
    )


def quarantine_records(invalid: DataFrame, error_ts: Column, retry_count: Column | int = 1) -> DataFrame:
    """Error record per invalid raw row, keeping its payload and topic position for a later retry."""
    payload = F.col("raw_payload")
    return invalid.select(
        "ingestion_id",
        error_ts.cast("timestamp").alias("error_timestamp"),
        F.lit("silver_transform").alias("error_type"),
        F.when(payload.isNull() | (payload == ""), F.lit("empty_payload")).alias("error_message"),
        payload.alias("raw_payload"),
        (retry_count if isinstance(retry_count, Column) else F.lit(retry_count)).cast("int").alias("retry_count"),
        "kafka_partition",
        "kafka_offset",
    )


def missing_fields(required: list[str] = WIDE_REQUIRED) -> Column:
    """Names of required fields that are null, empty or blank, in the listed order."""
    return F.array_compact(F.array(*[F.when(blank(F.col(c)), F.lit(c)) for c in required]))
