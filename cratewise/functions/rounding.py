"""Rounding rules.

Planning outputs round half to even (banker's rounding) at a fixed number of places, the
way NumPy does: scale, round to the nearest even integer, unscale. Spark's ``bround`` works
on the decimal representation and ``round`` rounds half up, so neither matches; ``rint`` on
the scaled double does. Screen figures round half up (``floor(x + 0.5)``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int = 0) -> Column:
    """Round a double half to even at ``places`` decimals; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_up(col: Column | str) -> Column:
    """Round to a whole number with halves going up, ``floor(x + 0.5)``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c + F.lit(0.5))


def to_long(col: Column) -> Column:
    """Cast a whole-valued double to bigint, keeping null."""
    return col.cast("bigint")
