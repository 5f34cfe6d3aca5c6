"""Small market tables built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aeromarket.sources.schemas import DOMESTIC_MARKET

DEFAULTS = {
    "year": 2021, "quarter": 3, "month": 7, "class": "F", "airline_id": 1, "unique_carrier": "AA",
    "unique_carrier_name": "Alpha", "origin_airport_id": 10, "origin": "AAA", "origin_city_name": "A City",
    "dest_airport_id": 20, "dest": "BBB", "dest_city_name": "B City", "passengers": 100, "freight": 0,
    "mail": 0, "distance": 500, "batch_id": 1, "loaded_at": dt.datetime(2021, 8, 5),
}


def market(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Market lines from partial rows; unspecified columns take DEFAULTS."""
    full = [tuple({**DEFAULTS, **r}[f.name] for f in DOMESTIC_MARKET.fields) for r in rows]
    return spark.createDataFrame(full, DOMESTIC_MARKET)
