"""Portfolio-wide parameters.

Every report is computed "as of" a fixed portfolio date rather than the wall
clock, so a rerun over the same extracts always gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Business parameters shared by the rollups, reports and rules."""

    # Portfolio date that ages, life consumed and "overdue" are measured at.
    as_of: dt.date = dt.date(2026, 3, 24)
    # Start (inclusive, open-ended) of the recent reactive-spend window.
    recent_from: dt.date = dt.date(2024, 1, 1)
    # Condition score below which an asset is "poor or critical".
    poor_below: Decimal = Decimal("2.5")
    # Condition score below which renewal is immediate.
    immediate_below: Decimal = Decimal("2.0")
    # Rounded life-consumed percentage from which an asset counts as aged.
    aged_pct: float = 80.0
    # Recent reactive spend above which the maintenance strategy is reviewed.
    review_spend: Decimal = Decimal("20000")
    # Length of the renewal priority register.
    top_n: int = 25
    # First month of the July-to-June fiscal year.
    fiscal_start_month: int = 7


DEFAULT = Settings()
