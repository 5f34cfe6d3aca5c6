"""Comparison of a Spark result with rows from another engine, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def diff_rows(actual: list[tuple], expected: list[tuple], places: int = 6) -> tuple[Counter, Counter]:
    """Rows only in ``actual`` and rows only in ``expected``, doubles rounded to ``places``."""
    a = Counter(tuple(_norm(v, places) for v in r) for r in actual)
    e = Counter(tuple(_norm(v, places) for v in r) for r in expected)
    return a - e, e - a
