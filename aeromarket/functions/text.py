"""Text normalisation for matching reported labels with the lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(col: Column) -> Column:
    """The text without white space at either end (Unicode white space included)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def loose_key(col: Column) -> Column:
    """Trimmed and lower-cased, so that case and end spaces do not matter."""
    return F.lower(strip_space(col))
