"""Carrier pairs meeting over time, and markets as undirected airport pairs."""

from __future__ import annotations

from pyspark.sql import functions as F

from aeromarket.operators import merger, overlap
from tests.helpers import market


def _trend(spark, rows):
    lines = market(spark, rows)
    return {
        (r.year, r.quarter, r.airline_a, r.airline_b): tuple(r)[4:]
        for r in overlap.carrier_pair_overlap_trend(lines, lines.select("year", "quarter")).collect()
    }


def test_pair_trend_counts_growth_and_end_of_competition(spark):
    rows = [
        # 2021 Q3: carriers 1 and 2 meet on route 10->20; carrier 3 flies alone elsewhere.
        {"airline_id": 1, "passengers": 5}, {"airline_id": 2, "passengers": 7},
        {"airline_id": 2, "passengers": None},
        {"airline_id": 3, "origin_airport_id": 30},
        # 2021 Q4: they meet on two routes, and carrier 3 joins 10->20.
        {"quarter": 4, "month": 10, "airline_id": 1, "passengers": 1},
        {"quarter": 4, "month": 10, "airline_id": 2, "passengers": 2},
        {"quarter": 4, "month": 10, "airline_id": 3, "passengers": None},
        {"quarter": 4, "month": 10, "airline_id": 1, "dest_airport_id": 40, "passengers": 3},
        {"quarter": 4, "month": 10, "airline_id": 2, "dest_airport_id": 40, "passengers": 4},
        # 2022 Q1: nobody meets; the quarter is covered by this lone line.
        {"year": 2022, "quarter": 1, "month": 1, "airline_id": 1},
        # A line without a carrier never forms a pair.
        {"airline_id": None},
    ]
    got = _trend(spark, rows)
    assert got == {
        (2021, 3, 1, 2): (1, 5, 7, 0, 1),
        (2021, 4, 1, 2): (2, 4, 6, 1, 1),
        (2021, 4, 1, 3): (1, 1, 0, 0, 1),
        (2021, 4, 2, 3): (1, 2, 0, 0, 1),
        (2022, 1, 1, 2): (0, 0, 0, 2, -2),
        (2022, 1, 1, 3): (0, 0, 0, 1, -1),
        (2022, 1, 2, 3): (0, 0, 0, 1, -1),
    }


def test_pair_trend_stops_at_the_last_covered_quarter(spark):
    got = _trend(spark, [{"airline_id": 1}, {"airline_id": 2}])
    assert list(got) == [(2021, 3, 1, 2)]


def test_airport_pairs_fold_both_directions_into_one_market(spark):
    lines = market(spark, [
        {"unique_carrier_name": "A", "origin": "ZZZ", "dest": "AAA", "passengers": 60},
        {"unique_carrier_name": "B", "origin": "AAA", "dest": "ZZZ", "passengers": 40},
        {"unique_carrier_name": "B", "origin": None, "dest": "AAA", "passengers": 1000},
        {"unique_carrier_name": "A", "origin": "AAA", "dest": None, "passengers": 1000},
    ])
    pairs = overlap.airport_pairs(lines)
    assert sorted(map(tuple, pairs.select("origin", "dest").distinct().collect()), key=str) == [
        ("AAA", "ZZZ"), (None, None)
    ]
    change = merger.hhi_change(pairs, "A", "B").collect()
    # One shared market: shares 60% and 40%; the lines missing a code form no market.
    assert [(r.origin, r.dest, r.pre_hhi, r.post_hhi, r.delta_hhi) for r in change] == [
        ("AAA", "ZZZ", 5200, 10000, 4800)
    ]
    directed = merger.hhi_change(lines.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()), "A", "B")
    assert directed.count() == 0


def test_route_hhi_by_airport_pair_adds_both_directions(spark):
    from aeromarket.operators import concentration

    lines = market(spark, [
        {"airline_id": 1, "origin_airport_id": 20, "dest_airport_id": 10, "passengers": 30},
        {"airline_id": 1, "origin_airport_id": 10, "dest_airport_id": 20, "passengers": 30},
        {"airline_id": 2, "origin_airport_id": 10, "dest_airport_id": 20, "passengers": 40},
        {"airline_id": 3, "origin_airport_id": 10, "dest_airport_id": 30, "passengers": None},
        {"airline_id": 4, "origin_airport_id": 40, "dest_airport_id": 40, "passengers": 5},
        {"airline_id": 4, "quarter": None, "passengers": 1000},
    ])
    got = {(r.airport_a, r.airport_b): (r.total_passengers, r.carriers, r.directions, r.hhi)
           for r in concentration.route_hhi_by_airport_pair(lines).collect()}
    # Shares 60% and 40% over both directions; an all-NULL market has no HHI; a loop is one direction.
    assert got == {(10, 20): (100, 2, 2, 5200), (10, 30): (None, 1, 1, None), (40, 40): (5, 1, 1, 10000)}
