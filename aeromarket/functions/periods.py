"""Reporting periods: inclusive ranges of (year, quarter)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Quarter = tuple[int, int]


def in_period(start: Quarter, end: Quarter, year: str = "year", quarter: str = "quarter") -> Column:
    """True when (year, quarter) lies from ``start`` to ``end``, both included.

    The test is written on the bare columns, so Parquet min/max statistics and
    partition pruning apply to it. NULL year or quarter gives NULL, which a filter
    treats as out of scope. A start after the end selects nothing.
    """
    (y0, q0), (y1, q1) = start, end
    y, q = F.col(year), F.col(quarter)
    after_start = (y > y0) | ((y == y0) & (q >= q0))
    before_end = (y < y1) | ((y == y1) & (q <= q1))
    return after_start & before_end & (y >= y0) & (y <= y1)


def scope(fact: DataFrame, start: Quarter, end: Quarter, service_class: str | None = "F") -> DataFrame:
    """Lines of one period and one service class, matched exactly.

    ``service_class=None`` keeps every class.
    """
    cond = in_period(start, end)
    if service_class is not None:
        cond = cond & (F.col("class") == F.lit(service_class))
    return fact.where(cond)


def quarter_index(year: str = "year", quarter: str = "quarter") -> Column:
    """Consecutive quarters as consecutive integers: year * 4 + quarter - 1."""
    return F.col(year) * 4 + F.col(quarter) - 1
