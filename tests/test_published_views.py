"""Screens publish their intermediate tables as views that SQL can read."""

from __future__ import annotations

from aeromarket.plans import jobs
from tests.helpers import market


def test_sql_reads_the_tables_of_a_screen(spark, tmp_path):
    folder = str(tmp_path)
    period = {"year": 2021, "quarter": 4, "class": "F", "origin": "AAA", "dest": "BBB"}
    market(spark, [
        {**period, "unique_carrier_name": jobs.ACQUIRER, "passengers": 60},
        {**period, "unique_carrier_name": jobs.TARGET, "passengers": 20},
        {**period, "unique_carrier_name": "Other", "passengers": 20},
        {**period, "unique_carrier_name": jobs.ACQUIRER, "dest": "CCC"},
    ]).write.parquet(f"{folder}/domestic_market.parquet")

    def read(query):
        return sorted(map(tuple, spark.sql(query).collect()))

    assert jobs.head_to_head_markets(spark, folder).first()[0] == 1
    assert read("SELECT dest FROM screen_acquirer_routes") == [("BBB",), ("CCC",)]
    assert read("SELECT dest FROM screen_target_routes") == read("SELECT dest FROM screen_route_overlap") == [("BBB",)]
    jobs.concentration_screen(spark, folder)
    assert read("SELECT dest, hhi FROM screen_overlap_hhi") == [("BBB", 4400)]
    assert read("SELECT airline, market_share FROM screen_market_share WHERE dest = 'CCC'") == [(jobs.ACQUIRER, 100.0)]
    jobs.merger_screen(spark, folder)
    assert {4400, 6800, 2400} <= set(read("SELECT * FROM screen_hhi_change")[0])
