"""Aggregate helpers that keep results independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(col: Column | str) -> Column:
    """Sum of a money or quantity column in decimal arithmetic, returned as a double.

    Summing doubles in a different order (another partitioning) can move a total across a
    rounding tie; a decimal sum is exact, so rounding afterwards gives the same answer on
    one core or a thousand.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,6)")).cast("double")


def exact_mean(col: Column | str) -> Column:
    """Mean in decimal arithmetic (nulls skipped), returned as a double.

    A mean that lies exactly on a rounding tie (18.385) stays on it, so the half-even
    rounding that follows does not depend on the order in which doubles were added.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c.cast("decimal(38,6)")).cast("double")


def sorted_distinct_join(col: Column | str, sep: str = ", ") -> Column:
    """Sorted distinct non-null values joined by ``sep``; ``''`` when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_join(F.array_sort(F.collect_set(c)), sep)
