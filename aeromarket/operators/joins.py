"""Join helpers: size-checked broadcast and NULL-safe keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups at or below this many rows are shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup for broadcast only after counting it.

    Counting a lookup costs one small job; a lookup larger than ``max_rows`` is left
    to the planner, which shuffles it or broadcasts it at run time when adaptive
    execution measures it small enough.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition that matches NULL with NULL on every key."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
