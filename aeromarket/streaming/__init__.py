"""Market measures kept current over a stream of market lines (Structured Streaming)."""

from aeromarket.streaming.monitors import (
    batch_monitor,
    carrier_totals,
    load_month_totals,
    merger_screen,
    route_hhi,
    route_volume,
)
from aeromarket.streaming.sink import KeyedSink, run_until_caught_up

__all__ = [
    "KeyedSink",
    "run_until_caught_up",
    "carrier_totals",
    "route_hhi",
    "route_volume",
    "merger_screen",
    "batch_monitor",
    "load_month_totals",
]
