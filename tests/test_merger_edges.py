"""The single-scan merger screen against a brute-force computation on odd inputs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import functions as F

from aeromarket.functions.exact import div_round_half_up, hhi_rounded, mean_round2, percent_round2
from aeromarket.operators import concentration, merger
from tests.helpers import market

A, B = "Alpha", "Bravo"


def half_up(x: Fraction) -> int:
    return int((2 * x.numerator + x.denominator) // (2 * x.denominator))


def brute_force(rows, a, b):
    """Shared routes with (pre, post, delta), by relabelling and re-summing in Python."""
    routes = {}
    for r in rows:
        if r.get("origin", "AAA") is None or r.get("dest", "BBB") is None:
            continue
        routes.setdefault((r.get("origin", "AAA"), r.get("dest", "BBB")), []).append(r)
    out = {}
    for key, rs in routes.items():
        names = {r["unique_carrier_name"] for r in rs}
        if a not in names or b not in names:
            continue

        def hhi(relabel):
            vols = {}
            for r in rs:
                name = a if relabel and r["unique_carrier_name"] == b else r["unique_carrier_name"]
                p = r.get("passengers", 100)
                vols.setdefault(name, None)
                if p is not None:
                    vols[name] = (vols[name] or 0) + p
            known = [v for v in vols.values() if v is not None]
            total = sum(known)
            if not known or total == 0:
                return None
            return half_up(Fraction(10000 * sum(v * v for v in known), total * total))

        pre, post = hhi(False), hhi(True)
        out[key] = (pre, post, None if pre is None else post - pre)
    return out


ROWS = [
    # plain shared route
    {"unique_carrier_name": A, "passengers": 300},
    {"unique_carrier_name": B, "passengers": 100},
    {"unique_carrier_name": "Charlie", "passengers": 600},
    # shared route where the target's lines are all NULL: it competes with volume 0
    {"origin": "CCC", "unique_carrier_name": A, "passengers": 50},
    {"origin": "CCC", "unique_carrier_name": B, "passengers": None},
    {"origin": "CCC", "unique_carrier_name": "Charlie", "passengers": 50},
    # shared route with a zero total: HHI undefined, still counted as shared
    {"origin": "DDD", "unique_carrier_name": A, "passengers": 0},
    {"origin": "DDD", "unique_carrier_name": B, "passengers": 0},
    # NULL origin never forms a shared route
    {"origin": None, "unique_carrier_name": A, "passengers": 5},
    {"origin": None, "unique_carrier_name": B, "passengers": 5},
    # only one party
    {"origin": "EEE", "unique_carrier_name": A, "passengers": 7},
    # repeated identical lines both count
    {"origin": "FFF", "unique_carrier_name": A, "passengers": 1},
    {"origin": "FFF", "unique_carrier_name": A, "passengers": 1},
    {"origin": "FFF", "unique_carrier_name": B, "passengers": 1},
    # a half exactly at the rounding boundary: shares 1/8 and 7/8 -> HHI 7812.5
    {"origin": "GGG", "unique_carrier_name": A, "passengers": 1},
    {"origin": "GGG", "unique_carrier_name": B, "passengers": 7},
]


def test_hhi_change_matches_brute_force(spark):
    df = merger.hhi_change(market(spark, ROWS), A, B)
    got = {(r.origin, r.dest): (r.pre_hhi, r.post_hhi, r.delta_hhi) for r in df.collect()}
    assert got == brute_force(ROWS, A, B)
    assert got[("GGG", "BBB")][0] == 7813  # 7812.5 rounds half up
    assert got[("DDD", "BBB")] == (None, None, None)


def test_screen_summary_counts_undefined_routes_but_not_in_means(spark):
    row = merger.merger_screen(merger.hhi_change(market(spark, ROWS), A, B)).first()
    expected = brute_force(ROWS, A, B)
    pres = [v[0] for v in expected.values() if v[0] is not None]
    assert row.total_overlapping_markets == len(expected)
    assert row.avg_pre_merger_hhi == half_up(Fraction(100 * sum(pres), len(pres))) / 100


def test_no_flagged_route_gives_null_count(spark):
    rows = [{"unique_carrier_name": A, "passengers": 1}, {"unique_carrier_name": B, "passengers": 0},
            {"unique_carrier_name": "Charlie", "passengers": 1000}]
    row = merger.merger_screen(merger.hhi_change(market(spark, rows), A, B)).first()
    assert row.total_overlapping_markets == 1
    assert row.presumptively_illegal is None and row.pct_presumptively_illegal is None


def test_swapping_parties_leaves_hhi_change_alone(spark):
    lines = market(spark, ROWS)
    ab = {tuple(r) for r in merger.hhi_change(lines, A, B).collect()}
    ba = {tuple(r) for r in merger.hhi_change(lines, B, A).collect()}
    assert ab == ba


def test_merger_never_lowers_hhi_and_keeps_totals(spark):
    lines = market(spark, ROWS)
    before = concentration.route_volume(lines).groupBy("origin", "dest").agg(F.sum("tot_passengers").alias("t"))
    after = merger.merge_carriers(lines, A, B).groupBy("origin", "dest").agg(F.sum("tot_passengers").alias("t"))
    assert sorted(map(tuple, before.collect()), key=str) == sorted(map(tuple, after.collect()), key=str)
    for r in merger.hhi_change(lines, A, B).collect():
        if r.delta_hhi is not None:
            assert r.delta_hhi >= 0


def test_exact_rounding_of_halves(spark):
    df = spark.createDataFrame([(1005, 1000), (5, 2), (7, 2), (0, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(div_round_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [1, 3, 4, 0]
    # 10000 * (1^2 + 7^2) / 8^2 = 7812.5 -> 7813
    row = spark.createDataFrame([(50, 8)], "ss bigint, t bigint").select(hhi_rounded(F.col("ss"), F.col("t"))).first()
    assert row[0] == 7813
    pct = spark.createDataFrame([(1, 8)], "p bigint, w bigint").select(percent_round2(F.col("p"), F.col("w"))).first()
    assert pct[0] == 12.5
    mean = spark.createDataFrame([(1,), (2,), (2,), (None,)], "v bigint").agg(mean_round2(F.col("v"))).first()
    assert mean[0] == 1.67


def test_zero_divisor_gives_null(spark):
    row = spark.createDataFrame([(5, 0)], "ss bigint, t bigint").select(hhi_rounded(F.col("ss"), F.col("t"))).first()
    assert row[0] is None


def test_large_volumes_do_not_overflow(spark):
    big = 3_000_000_000
    rows = [{"unique_carrier_name": A, "passengers": big}, {"unique_carrier_name": B, "passengers": big}]
    r = merger.hhi_change(market(spark, rows), A, B).first()
    assert (r.pre_hhi, r.post_hhi, r.delta_hhi) == (5000, 10000, 5000)
