"""Thresholds and run parameters shared by the claims and filings jobs.

Every value is a plain parameter with the documented default, so a job can be rerun with other cut-offs
without code changes. Times that would otherwise come from the wall clock ("today", "now") are passed in.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ClaimsRules:
    """Rule cut-offs for provider fraud flags and severity (comparisons are strict where noted)."""

    duplicate_ratio: float = 0.05          # flag when duplicate_claim_ratio > this
    claims_per_patient: float = 100.0      # flag when total_claims > this * unique_patients
    high_cost_ratio: float = 0.50          # flag when high_cost_procedure_ratio > this
    weekend_ratio: float = 0.30            # flag when weekend_claim_ratio > this
    reimbursement_sigmas: float = 3.0      # flag when per-patient amount > mean + this * sample stddev
    critical_score: float = 0.7
    high_score: float = 0.5
    medium_score: float = 0.3
    # Procedure codes treated as high cost when they are the primary procedure of a claim.
    high_cost_codes: tuple[str, ...] = ("4154", "1761", "3995", "0106", "3310", "3722", "5119")


@dataclass(frozen=True)
class ForestParams:
    """Isolation forest settings: 100 trees of up to 256 sampled providers, fixed seed."""

    n_trees: int = 100
    sample_size: int = 256
    seed: int = 42
    contamination: float = 0.1              # predicted class: scaled score >= 1 - contamination


# The ten provider measures the isolation forest looks at, in model order.
MODEL_FEATURES: tuple[str, ...] = (
    "total_claims",
    "unique_patients",
    "unique_physicians",
    "avg_claim_amount",
    "avg_claim_duration_days",
    "avg_chronic_conditions",
    "duplicate_claim_ratio",
    "weekend_claim_ratio",
    "high_cost_procedure_ratio",
    "reimbursement_per_patient",
)


@dataclass(frozen=True)
class FilingsRules:
    """Cut-offs of the filings quality gate and the sentiment based severity."""

    quarantine_rate: float = 0.05           # alarm when quarantined / raw > this
    drop_threshold: float = -0.40           # sentiment delta at or below this is a sharp drop
    medium_drop: float = -0.20              # delta severity cut for medium
    trend_band: float = 0.05                # 30 vs 90 day mean difference that counts as a trend
    max_retries: int = 3
    forms: tuple[str, ...] = ("10-K", "10-Q", "8-K")


@dataclass(frozen=True)
class RunContext:
    """Run-level parameters: run timestamp and the dates that stand for "today"."""

    run_ts: dt.datetime = field(default_factory=lambda: dt.datetime.now().replace(microsecond=0))
    claims_as_of: dt.date = dt.date(2025, 1, 1)
    filings_as_of: dt.date = dt.date(2024, 6, 30)
