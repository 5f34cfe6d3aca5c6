"""Graph reports against brute force, and approximate quantiles against exact ranks."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from aeromarket.operators import approx, network
from tests.helpers import market


def _links(spark, pairs, year=2020):
    rows = [{"year": year, "origin_airport_id": a, "dest_airport_id": b, "passengers": p} for a, b, p in pairs]
    return network.flown_links(market(spark, rows))


PAIRS = [(1, 2, 5), (2, 3, 5), (3, 2, 5), (4, 5, 1), (6, 6, 3), (7, 8, 0), (8, 9, None), (10, 4, 2), (2, 1, 5)]


def test_components_match_union_find(spark):
    got = {(r.airport_id, r.component_id, r.component_size)
           for r in network.connected_airports(_links(spark, PAIRS)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b, p in PAIRS:
        if p is not None and p > 0:
            find(a), find(b)
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = {(n, min(g), len(g)) for g in groups.values() for n in g}
    assert got == expected
    assert 7 not in {g[0] for g in got}  # a link without passengers adds nothing


def test_long_chain_settles(spark):
    chain = [(i, i + 1, 1) for i in range(1, 40)]
    rows = network.connected_airports(_links(spark, list(reversed(chain)))).collect()
    assert {r.component_id for r in rows} == {1} and {r.component_size for r in rows} == {40}


def test_hub_legs_match_breadth_first_search(spark):
    pairs = [(1, 2, 1), (2, 3, 1), (3, 1, 1), (1, 4, 1), (4, 3, 1), (5, 1, 1), (3, 3, 1), (2, 6, 0)]
    hubs = spark.createDataFrame([(1,), (5,), (9,)], "airport_id bigint")
    got = {(r.hub_airport_id, r.airport_id, r.legs) for r in network.hub_legs(_links(spark, pairs), hubs).collect()}
    edges = {}
    for a, b, p in pairs:
        if p and a != b:
            edges.setdefault(a, set()).add(b)
    expected = set()
    for hub in (1, 5, 9):
        if hub not in edges:
            continue
        dist, frontier = {hub: 0}, [hub]
        while frontier:
            nxt = []
            for n in frontier:
                for m in edges.get(n, ()):
                    if m not in dist:
                        dist[m] = dist[n] + 1
                        nxt.append(m)
            frontier = nxt
        expected |= {(hub, n, d) for n, d in dist.items() if n != hub}
    assert got == expected


def test_quantiles_within_rank_bound(spark):
    rows = [{"year": 2020 + (i % 2), "origin_airport_id": i, "dest_airport_id": i + 1000,
             "passengers": (i * 7919) % 10007} for i in range(2000)]
    rows.append({"year": 2020, "origin_airport_id": 5000, "dest_airport_id": 5001, "passengers": None})
    lines = market(spark, rows)
    result = {r.year: r for r in approx.approx_route_volume_quantiles(lines).collect()}
    per_route = lines.groupBy("year", "origin_airport_id", "dest_airport_id").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).alias("p"))
    for year in (2020, 2021):
        values = sorted(r.p for r in per_route.where(F.col("year") == year).collect())
        n = len(values)
        assert result[year].routes == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(result[year], name)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_hub_legs_on_a_long_chain_across_consolidations(spark):
    chain = [(i, i + 1, 1) for i in range(1, 21)]
    hubs = spark.createDataFrame([(1,)], "airport_id bigint")
    got = {(r.airport_id, r.legs) for r in network.hub_legs(_links(spark, chain), hubs, consolidate_every=3).collect()}
    assert got == {(i, i - 1) for i in range(2, 22)}
