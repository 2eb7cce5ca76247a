"""Business rules shared by planning, dashboard and review queries.

The thresholds below are the planning team's rules: price tiers, cut rates per tier,
purchase-order severity bands and alert severity bands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tier thresholds (price per case): at least 22 is Tier 1, at least 18 is Tier 2.
TIER1_MIN_PRICE = 22.0
TIER2_MIN_PRICE = 18.0
TIER_1, TIER_2, TIER_3 = "Tier 1", "Tier 2", "Tier 3"
# Long tier labels used by the allocation screen and the what-if scenarios.
TIER_LABELS = {
    TIER_1: "Tier 1 - High Margin",
    TIER_2: "Tier 2 - Standard",
    TIER_3: "Tier 3 - Flexible",
}
# Cut multipliers of the flat cut rate per tier: Tier 1 is protected, Tier 2 takes half,
# Tier 3 takes double; every rate is capped at 1.
TIER2_CUT_FACTOR = 0.5
TIER3_CUT_FACTOR = 2.0
# Shortage bands in cases, shared by purchase-order and alert severity.
CRITICAL_QTY, HIGH_QTY, MEDIUM_QTY = 2000.0, 1000.0, 500.0
# Share-of-demand bands used by alert severity.
CRITICAL_SHARE, HIGH_SHARE, MEDIUM_SHARE = 0.50, 0.30, 0.15
# Purchases are suggested in lots of this many cases.
LOT_SIZE = 50


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def price_tier(price: Column | str) -> Column:
    """Tier 1 at a price of 22 or more, Tier 2 at 18 or more, otherwise (null too) Tier 3."""
    p = _c(price)
    return (
        F.when(p >= F.lit(TIER1_MIN_PRICE), F.lit(TIER_1))
        .when(p >= F.lit(TIER2_MIN_PRICE), F.lit(TIER_2))
        .otherwise(F.lit(TIER_3))
    )


def tier_rank(tier: Column | str) -> Column:
    """1, 2 or 3 for a tier label (short or long form); null for anything else."""
    t = _c(tier)
    return (
        F.when(t.startswith("Tier 1"), F.lit(1))
        .when(t.startswith("Tier 2"), F.lit(2))
        .when(t.startswith("Tier 3"), F.lit(3))
    )


def cut_rate(tier: Column | str, flat_rate: Column | str) -> Column:
    """Unrounded cut rate of a tier given the flat cut rate."""
    t = _c(tier)
    f = _c(flat_rate)
    return (
        F.when(t == F.lit(TIER_1), F.lit(0.0))
        .when(t == F.lit(TIER_2), F.least(f * F.lit(TIER2_CUT_FACTOR), F.lit(1.0)))
        .otherwise(F.least(f * F.lit(TIER3_CUT_FACTOR), F.lit(1.0)))
    )


def po_severity(shortage: Column | str) -> Column:
    """Severity of a purchase-order shortage in cases."""
    q = _c(shortage)
    return (
        F.when(q >= F.lit(CRITICAL_QTY), F.lit("Critical"))
        .when(q >= F.lit(HIGH_QTY), F.lit("High"))
        .when(q >= F.lit(MEDIUM_QTY), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def alert_severity(shortage: Column | str, demand: Column | str) -> Column:
    """Severity by shortage in cases or by its share of demand (0 unless demand is positive)."""
    q = _c(shortage)
    d = _c(demand)
    share = F.when(d > 0, q / d).otherwise(F.lit(0.0))
    return (
        F.when((q >= F.lit(CRITICAL_QTY)) | (share >= F.lit(CRITICAL_SHARE)), F.lit("Critical"))
        .when((q >= F.lit(HIGH_QTY)) | (share >= F.lit(HIGH_SHARE)), F.lit("High"))
        .when((q >= F.lit(MEDIUM_QTY)) | (share >= F.lit(MEDIUM_SHARE)), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def lot_up(qty: Column | str, lot: int = LOT_SIZE) -> Column:
    """Round a quantity up to a whole number of lots: ``ceil(x / lot) * lot``."""
    return F.ceil(_c(qty) / F.lit(float(lot))) * F.lit(lot)
