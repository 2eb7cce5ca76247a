"""Column expressions shared by the operators: parsing, rounding and business rules."""

from cratewise.functions.rounding import round_half_even, round_half_up
from cratewise.functions.text import (
    clean_text,
    date_from_key,
    date_key,
    parse_date,
    parse_number,
    parse_timestamp_ntz,
    strip_ws,
)
from cratewise.functions.rules import (
    alert_severity,
    cut_rate,
    lot_up,
    po_severity,
    price_tier,
    tier_rank,
)

__all__ = [
    "round_half_even",
    "round_half_up",
    "clean_text",
    "date_from_key",
    "date_key",
    "parse_date",
    "parse_number",
    "parse_timestamp_ntz",
    "strip_ws",
    "alert_severity",
    "cut_rate",
    "lot_up",
    "po_severity",
    "price_tier",
    "tier_rank",
]
