"""Reports on rows at the edge of what they expect."""

from __future__ import annotations

import datetime as dt

from aeromarket.operators.network import connected_airports, hub_legs
from aeromarket.operators.quality import late_line_report
from aeromarket.operators.trends import route_volume_forecast
from aeromarket.plans import jobs
from tests.helpers import market


def quarters(n: int, **line) -> list[dict]:
    """A line in each of the last ``n`` quarters up to the end of 2022."""
    ends = [(2022 - i // 4, 4 - i % 4) for i in range(n)]
    return [{"year": y, "quarter": q, "month": 3 * q, **line} for y, q in ends]


def test_forecast_needs_a_full_prior_year_for_growth(spark):
    lines = market(spark, [
        *quarters(5, airline_id=1, passengers=100),  # new, and steady
        *quarters(4, airline_id=2, passengers=200),
        *[{**r, "passengers": 100} for r in quarters(8, airline_id=2)[4:]],  # doubled in a year
    ])
    found = {r.airline_id: r.forecast_passengers for r in route_volume_forecast(lines).collect()}
    assert found == {1: 100, 2: 400}


def test_late_lines_of_a_month_that_does_not_exist(spark):
    late = dt.datetime(2023, 6, 1)
    rows = late_line_report(market(spark, [{"month": 13, "loaded_at": late}, {"month": 7, "loaded_at": late}])).collect()
    assert [(r.month, r.late_rows) for r in rows] == [(7, 1)]


def test_load_without_a_valid_line(spark, tmp_path):
    market(spark, [{"month": 13}]).write.parquet(str(tmp_path / "domestic_market.parquet"))
    assert jobs.market_load(spark, str(tmp_path)).count() == 0
    assert spark.table("market_quarantine").where("reason is not null").count() == 1


def test_network_searches_end_only_when_nothing_is_left(spark):
    chain = spark.createDataFrame([(2021, i, i + 1) for i in range(1, 20)], "year int, src bigint, dst bigint")
    assert {r.component_id for r in connected_airports(chain).collect()} == {1}
    hubs = spark.createDataFrame([(1,)], "airport_id bigint")
    assert {r.airport_id: r.legs for r in hub_legs(chain, hubs).collect()} == {i: i - 1 for i in range(2, 21)}
