"""Exact ratios with a single half-up rounding.

Percentages and means are computed in decimal arithmetic and rounded once, half up, at the
requested scale. Intermediate quotients keep at least fifteen decimal places for the
counts and money totals used here, so the only rounding that shows is the final one.
Division by zero gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_DEC = "decimal(19,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(value, scale: int, dtype: str) -> Column:
    """Round a decimal expression half up to ``scale`` places and cast it to ``dtype``."""
    return F.round(_col(value), scale).cast(dtype)


def pct_of_counts(part, whole, scale: int = 2, dtype: str = "decimal(5,2)") -> Column:
    """``100 * part / whole`` for integer counts, rounded half up; NULL when ``whole`` is 0."""
    num = _col(part).cast(COUNT_DEC) * F.lit(100).cast("decimal(3,0)")
    return round_half_up(F.try_divide(num, _col(whole).cast(COUNT_DEC)), scale, dtype)


def pct_of_amounts(part, whole, scale: int = 2, dtype: str = "decimal(7,2)") -> Column:
    """``100 * part / whole`` for money totals, rounded half up; NULL when ``whole`` is 0."""
    num = _col(part).cast("decimal(24,2)") * F.lit(100).cast("decimal(3,0)")
    return round_half_up(F.try_divide(num, _col(whole).cast("decimal(24,2)")), scale, dtype)


def mean_half_up(total, count, scale: int, dtype: str) -> Column:
    """``total / count`` rounded half up; NULL when ``count`` is 0 or NULL."""
    return round_half_up(F.try_divide(_col(total), _col(count).cast(COUNT_DEC)), scale, dtype)


def sum_or_zero(value, dtype: str = "decimal(20,2)") -> Column:
    """Sum that is 0 instead of NULL over an empty or all-NULL group."""
    return F.coalesce(F.sum(_col(value)), F.lit(0)).cast(dtype)
