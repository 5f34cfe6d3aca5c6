"""Column expressions shared by the analyses."""

from aeromarket.functions.periods import in_period, scope, quarter_index
from aeromarket.functions.exact import (
    idiv,
    div_round_half_up,
    mean_round2,
    percent_round2,
    hhi_rounded,
    hhi_value,
)

__all__ = [
    "in_period",
    "scope",
    "quarter_index",
    "idiv",
    "div_round_half_up",
    "mean_round2",
    "percent_round2",
    "hhi_rounded",
    "hhi_value",
]
