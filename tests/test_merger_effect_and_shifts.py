"""Merger effects, fare margins, latest fares, level shifts and subtotals on rows built here."""

from __future__ import annotations

import itertools
import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from aeromarket.operators.fares import latest_fares
from aeromarket.operators.margins import AT_ONCE, KEYS, fare_margins, sum_draws
from aeromarket.operators.matching import nearest
from aeromarket.operators.merger_effect import fare_effect, match_routes, request_quarters, route_changes
from aeromarket.operators.shifts import level_shifts
from aeromarket.operators.traffic import traffic_subtotals
from aeromarket.plans import jobs
from aeromarket.sources.schemas import SCHEMAS
from tests.conftest import data_dir
from tests.helpers import market
from tests.test_plans import plan_text

SURVEY = "sample_id bigint, year int, quarter int, airline_id bigint, origin_airport_id bigint, dest_airport_id bigint, fare_cents bigint, passengers bigint"


def survey(spark, rows):
    """Samples of (year, quarter, airline_id, origin, dest, fare_cents, passengers)."""
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SURVEY)


def test_effect_of_a_merger(spark):
    carriers = spark.createDataFrame([(1, "Alpha"), (2, "Beta"), (3, "Gamma")], "airline_id bigint, carrier_name string")
    requests = [(7, "Alpha", "Beta", "F"), (8, "Alpha", "Beta", None), (9, "Alpha", "Nobody", "F"), (10, "Beta", "Beta", "F")]
    proposals = spark.createDataFrame(
        [(i, a, t, 2020, 1, 2020, 2, c) for i, a, t, c in requests],
        "proposal_id bigint, acquirer_name string, target_name string, start_year int, start_quarter int, end_year int, end_quarter int, service_class string",
    )
    # Fares on 1-2 rise from 100 to 130. The routes 3-4 and 5-6 are untouched, 5-6 is more like 1-2; Alpha flies 7-8 later.
    fares = {(1, 2, 1): (100, 130), (1, 2, 2): (100, 130), (3, 4, 3): (100, 200), (5, 6, 3): (100, 110), (7, 8, 3): (100, 300)}
    samples = [(2020, q, a, o, d, fare, 10) for (o, d, a), both in fares.items() for q, fare in zip((1, 4), both, strict=True)]
    samples += [(2021, 2, 1, 7, 8, 100, 10), (2021, 3, 1, 5, 6, 999, 10), (2020, 1, 3, 3, 4, 0, 99)]
    sizes = {(1, 2): (1000, 500), (3, 4): (100, 500), (5, 6): (1100, 520), (7, 8): (1000, 500)}
    lines = market(spark, [
        {"year": 2020, "quarter": 2, "month": 4, "origin_airport_id": o, "dest_airport_id": d, "passengers": n, "distance": miles}
        for (o, d), (n, miles) in sizes.items()
    ])
    changes = route_changes(lines, survey(spark, samples), request_quarters(proposals, carriers), carriers)
    matches = match_routes(changes)
    assert [(m.proposal_id, m.origin_airport_id, m.matched_origin_airport_id) for m in matches.collect()] == [(7, 1, 5)]
    (row,) = fare_effect(matches).collect()
    assert tuple(row) == (7, 1, pytest.approx(30), pytest.approx(10), pytest.approx(20))


def test_nearest_points_are_exact(spark):
    rng = random.Random(1)
    spots = {g: [(i, round(rng.choice((rng.uniform(0, 30), rng.gauss(8, 0.01))), 3), round(rng.uniform(0, 9), 2)) for i in range(150)] for g in (1, 2)}
    points = {g: [(i, rng.uniform(0, 30), rng.uniform(0, 9)) for i in range(60)] for g in (1, 2, 3)}
    spots[1] += [(i + 500, x, y) for i, x, y in spots[1]]  # each place twice: the smaller id counts
    frame = lambda some: spark.createDataFrame([(g, *r) for g, rows in some.items() for r in rows], "g int, id int, x double, y double")
    found = {(r.g, r.id): r.match.id for r in nearest(frame(points), frame(spots), "g", ["id"]).collect()}
    assert found == {
        (g, i): min(((x - a) ** 2 + (y - b) ** 2, k) for k, a, b in spots[g])[1] for g in (1, 2) for i, x, y in points[g]
    }


def test_distant_candidates_are_dropped_as_they_are_found(spark):
    points = spark.createDataFrame([(1, i, i / 9, 1.0) for i in range(50)], "g int, id int, x double, y double")
    found = plan_text(nearest(points, points.where("id % 2 = 0"), "g", ["id"]))
    assert re.search(r"Join condition: .* <= reach", found)  # so none of them is sorted or spilt afterwards


def exact_points(samples: list[tuple[int, int]], points: list[float]) -> list[float]:
    """Points of the mean fare's distribution over all draws, for few samples."""
    chance = [math.exp(-1) / math.factorial(k) for k in range(9)]
    draws = []
    for times in itertools.product(range(9), repeat=len(samples)):
        if n := sum(t * p for t, (_, p) in zip(times, samples, strict=True)):
            draws.append((sum(t * f * p for t, (f, p) in zip(times, samples, strict=True)) / n, math.prod(chance[t] for t in times)))
    draws.sort()
    below = np.cumsum([p for _, p in draws]) / sum(p for _, p in draws)
    return [draws[min(len(draws) - 1, int(np.searchsorted(below, p)))][0] for p in points]


def test_margins_of_mean_fares(spark):
    rng = random.Random(2)
    groups = {d: [(rng.randint(5_000, 90_000), rng.randint(1, 9)) for _ in range(rng.randint(1, 4))] for d in range(300)}
    groups[1000] = [(700, p) for p in range(1, 9)]
    groups[2000] = [(100 + i % 101, 1) for i in range(5 * AT_ONCE)]  # lies in several tasks and pieces
    rows = [(2020, 1, 5, 1, d, fare, p) for d, some in groups.items() for fare, p in some] + [(2020, 1, 5, 1, 1, 0, 9), (2020, 1, 5, 1, 1, None, 9)]
    found = {r.dest_airport_id: r for r in fare_margins(survey(spark, rows)).collect()}
    assert found.keys() == groups.keys() and all(found[d].samples == len(g) for d, g in groups.items())
    for d, some in groups.items():
        assert found[d].mean_fare == pytest.approx(sum(f * p for f, p in some) / sum(p for _, p in some))
    assert found[1000].lower == found[1000].mean_fare == found[1000].upper == 700
    missed = 0
    for d in range(300):
        a, b, c, e = exact_points(groups[d], [0.01, 0.05, 0.95, 0.99])
        missed += not (a - 1e-6 <= found[d].lower <= b + 1e-6 and c - 1e-6 <= found[d].upper <= e + 1e-6)
    assert missed <= 3
    error = 1.96 * np.std([f for f, _ in groups[2000]]) / math.sqrt(len(groups[2000]))
    assert found[2000].upper - found[2000].lower == pytest.approx(2 * error, rel=0.1)


def test_latest_fare_known_by_then(spark):
    lines = market(spark, [{"year": y, "quarter": q, "month": 3 * q, "passengers": n} for y, q, n in ((2020, 1, 5), (2020, 3, None), (2021, 1, 7), (2021, 1, 7))])
    fares = survey(spark, [(2020, 2, 1, 10, 20, 100, 1), (2020, 2, 1, 10, 20, 400, 2), (2021, 2, 1, 10, 20, 900, 1), (2020, 4, 2, 10, 20, 5, 1), (2021, 1, 1, 10, 20, 0, 1)])
    key = (1, 10, 20)
    assert sorted(map(tuple, latest_fares(lines, fares).collect())) == [
        (2020, 1, *key, 5, None, None, None), (2020, 3, *key, 0, 300.0, 2020, 2), (2021, 1, *key, 14, 300.0, 2020, 2)
    ]


def least_division(values: list[int], price: float = 2.0) -> tuple[int, ...]:
    """The best cuts, by trying all divisions."""
    level = np.log1p(values)
    found = []
    for n in range(len(values)):
        for cuts in itertools.combinations(range(1, len(values)), n):
            parts = np.split(level, cuts)
            found.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * n, 9), n, cuts))
    return min(found)[2]


def test_shifts_are_the_best_division(spark):
    rng = random.Random(3)
    routes = {d: [rng.choice((0, 5, 400, 90_000)) for _ in range(rng.randint(1, 9))] for d in range(60)}
    routes |= {100: [0, 5000, 0], 101: [50] * 8, 102: [10, 10, 10, 2000, 2100, 1900]}
    rows = [
        {"year": 2019 + (q + 2) // 4, "month": 3 * ((q + 2) % 4) + 1, "dest_airport_id": d, "passengers": v or None}
        for d, values in routes.items() for q, v in enumerate(values) if v or q in (0, len(values) - 1)
    ]
    found = {d: [] for d in routes}
    for r in sorted(level_shifts(market(spark, rows)).collect(), key=lambda r: (r.year, r.quarter)):
        found[r.dest_airport_id].append((4 * r.year + r.quarter - 1 - 4 * 2019 - 2, r.mean_before, r.mean_after))
    for d, values in routes.items():
        cuts = least_division(values)
        means = [float(np.mean(p)) for p in np.split(np.array(values), cuts)]
        assert found[d] == [(c, pytest.approx(a), pytest.approx(b)) for c, a, b in zip(cuts, means, means[1:])]
    assert found[102] == [(3, 10, 2000)]


def test_subtotals_keep_null_classes_apart(spark):
    lines = market(spark, [{"class": None, "passengers": 1}, {"class": "F", "passengers": None}, {"class": "F", "airline_id": 2, "passengers": 4}])
    found = {tuple(r)[:6]: (r.lines, r.passengers) for r in traffic_subtotals(lines).collect()}
    assert found[True, True, False, None, None, None] == (1, 1) and found[True, True, True, None, None, None] == (3, 5)
    assert found[False, False, False, 2021, 1, "F"] == (1, 0) and len(found) == 3 + 2 + 2 + 3 + 1 + 2 + 2 + 1
    assert traffic_subtotals(lines.limit(0)).count() == 0


def test_matches_are_saved(spark, sf001):
    effect = jobs.merger_fare_effect(spark, sf001).collect()
    assert effect and sum(r.routes for r in effect) == spark.table("merger_route_matches").count()


def test_empty_survey(spark):
    empty = spark.createDataFrame([], SCHEMAS["fare_survey"])
    assert fare_margins(empty).count() == 0
    assert jobs.fare_error_margins(spark, data_dir("odd")).where("not lower <= upper").count() == 0


def test_draws_are_made_a_few_at_a_time():
    columns = {k: pa.array(np.ones(AT_ONCE, np.int64)) for k in KEYS}
    batch = pa.record_batch({**columns, "sample_id": pa.array(np.arange(AT_ONCE)), "passengers": columns["year"], "fare_cents": pa.array(np.arange(AT_ONCE))})
    tracemalloc.start()
    ((_, samples, cents, n),) = sum_draws(iter([batch]), 2000)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert samples.tolist() == [AT_ONCE] and n[0, 0] == AT_ONCE and cents[0, 0] == AT_ONCE * (AT_ONCE - 1) / 2
    assert abs(n[0, 1:].mean() / AT_ONCE - 1) < 0.01
    assert most < AT_ONCE * 2000  # all draws at once would take several times 8 bytes each
