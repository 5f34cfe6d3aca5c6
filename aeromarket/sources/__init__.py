"""Table schemas, readers and the storage locations that jobs write to."""

from aeromarket.sources.schemas import SCHEMAS, SchemaMismatch, check_schema
from aeromarket.sources.tables import read_table, read_market, market_stream

__all__ = [
    "SCHEMAS",
    "SchemaMismatch",
    "check_schema",
    "read_table",
    "read_market",
    "market_stream",
]
