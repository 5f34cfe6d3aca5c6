"""Exact arithmetic for rounded reports.

HHI values are rounded to whole numbers and summaries to two places, halves up,
before they are compared with thresholds. Rounding a double is not exact (the
binary value of 1.005 lies below it), so every rounded figure here is computed
from integers: ``round(n / d) = (2n + d) div 2d`` for n >= 0 and d > 0. Volumes are
widened to DECIMAL(38, 0) before squaring, which holds squared route totals far
beyond 10^9 passengers without overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def wide(col: Column) -> Column:
    return col.cast(WIDE)


def idiv(n: Column, d: Column) -> Column:
    """Integral division (SQL ``div``), exact on wide decimals; NULL for a NULL operand."""
    return F.call_function("div", n, d)


def div_round_half_up(n: Column, d: Column) -> Column:
    """n / d rounded to a whole number, halves up; NULL when d is 0 or NULL. n >= 0."""
    n, d = wide(n), wide(d)
    return F.when(d != 0, idiv(n * 2 + d, d * 2)).cast("bigint")


def hhi_rounded(sum_squares: Column, total: Column) -> Column:
    """10000 * sum(v^2) / T^2 as a whole number, halves up; NULL when T is 0 or NULL."""
    t = wide(total)
    return div_round_half_up(wide(sum_squares) * 10000, t * t)


def hhi_value(sum_squares: Column, total: Column) -> Column:
    """10000 * sum(v^2) / T^2 unrounded, as a double; NULL when T is 0 or NULL."""
    t = total.cast("double")
    return F.when(total != 0, sum_squares.cast("double") * 10000.0 / (t * t))


def round2_ratio(n: Column, d: Column) -> Column:
    """n / d rounded to two places, halves up, as a double; NULL when d is 0 or NULL."""
    return (div_round_half_up(wide(n) * 100, d).cast("double") / 100.0)


def mean_round2(values: Column) -> Column:
    """Aggregate: the mean of non-NULL whole numbers >= 0, rounded to two places."""
    return round2_ratio(F.sum(values), F.count(values))


def percent_round2(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to two places, halves up; NULL when whole is 0 or NULL."""
    return round2_ratio(wide(part) * 100, whole)
