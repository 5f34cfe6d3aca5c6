"""Route volume, market shares and Herfindahl-Hirschman concentration.

A market is a directed route (origin, dest): A to B and B to A are different
markets. A carrier's volume v on a route is its sum of passengers, NULLs ignored
(NULL when all are NULL); the route total T is the sum of the non-NULL v. The HHI
is the sum of squared percentage shares, 10000 * sum(v^2) / T^2, undefined when T
is 0 or NULL.

All functions aggregate lines to (route, carrier) first. That aggregate combines
map-side, so a busy route or a large carrier is reduced before the shuffle and each
later partition holds one route's carriers only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromarket.functions.exact import hhi_rounded, hhi_value, mean_round2, percent_round2, wide

ROUTE = ("origin", "dest")
NAME = "unique_carrier_name"


def route_volume(
    lines: DataFrame,
    route: Sequence[str] = ROUTE,
    firm: str | Column = NAME,
    firm_alias: str = "airline",
    volume: str = "passengers",
    volume_alias: str = "tot_passengers",
) -> DataFrame:
    """Passengers per route and carrier; NULL keys form groups of their own."""
    firm_col = F.col(firm) if isinstance(firm, str) else firm
    return lines.groupBy(*[F.col(c) for c in route], firm_col.alias(firm_alias)).agg(
        F.sum(volume).alias(volume_alias)
    )


def market_totals(
    vol: DataFrame,
    route: Sequence[str] = ROUTE,
    volume: str = "tot_passengers",
    total_alias: str = "passengers_per_route",
) -> DataFrame:
    """Adds each route's total of carrier volumes to every carrier row."""
    w = Window.partitionBy(*route)
    return vol.withColumn(total_alias, F.sum(volume).over(w))


def market_share(
    vol: DataFrame,
    route: Sequence[str] = ROUTE,
    volume: str = "tot_passengers",
    total_alias: str = "passengers_per_route",
) -> DataFrame:
    """Adds the route total and 100 * volume / total (NULL for a zero or NULL total)."""
    totals = market_totals(vol, route, volume, total_alias)
    share = F.when(
        F.col(total_alias) != 0, F.col(volume).cast("double") * 100.0 / F.col(total_alias)
    )
    return totals.withColumn("market_share", share)


def route_sums(vol: DataFrame, route: Sequence[str] = ROUTE, volume: str = "tot_passengers") -> DataFrame:
    """Per route: T = sum of carrier volumes and SS = sum of their squares (exact)."""
    v = F.col(volume)
    return vol.groupBy(*route).agg(
        F.sum(v).alias("total"),
        F.sum(wide(v) * wide(v)).alias("sum_squares"),
        F.count(F.lit(1)).alias("carriers"),
    )


def route_hhi(
    vol: DataFrame,
    route: Sequence[str] = ROUTE,
    volume: str = "tot_passengers",
    alias: str = "hhi",
) -> DataFrame:
    """Unrounded HHI of every route; routes where it is undefined are left out."""
    sums = route_sums(vol, route, volume)
    return sums.select(
        *route, hhi_value(F.col("sum_squares"), F.col("total")).alias(alias)
    ).where(F.col(alias).isNotNull())


def concentration_summary(shared_hhi: DataFrame, level: int = 2500, hhi: str = "hhi") -> DataFrame:
    """Number of shared routes, those with HHI strictly above ``level``, and their percentage."""
    above = F.count_if(F.col(hhi) > level)
    return shared_hhi.agg(
        F.count(F.lit(1)).alias("num_markets"),
        above.alias("num_markets_above_level"),
        percent_round2(above, F.count(F.lit(1))).alias("pct_above_level"),
    )


def hhi_band(hhi: Column) -> Column:
    """'unconcentrated' below 1500, 'moderate' from 1500 to 2500, 'high' above, else 'undefined'."""
    return (
        F.when(hhi.isNull(), F.lit("undefined"))
        .when(hhi < 1500, F.lit("unconcentrated"))
        .when(hhi <= 2500, F.lit("moderate"))
        .otherwise(F.lit("high"))
    )


def hhi_band_distribution(scoped: DataFrame) -> DataFrame:
    """Routes (both codes non-NULL) and their passengers in each concentration band."""
    lines = scoped.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    sums = route_sums(route_volume(lines))
    banded = sums.select(
        hhi_band(hhi_rounded(F.col("sum_squares"), F.col("total"))).alias("band"), "total"
    )
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("routes"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("passengers"),
    )


def market_leaders(scoped: DataFrame) -> DataFrame:
    """The carrier with the largest volume on each route with a positive total.

    Ties go to the smallest name in binary order. The runner-up share is the second
    largest volume's share (equal to the leader's when tied), 0 with one carrier.
    """
    lines = scoped.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    vol = route_volume(lines).where(F.col("tot_passengers").isNotNull())
    w = Window.partitionBy(*ROUTE).orderBy(F.desc("tot_passengers"), F.asc("airline"))
    ranked = vol.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= 2)
    per_route = ranked.groupBy(*ROUTE).agg(
        F.max(F.when(F.col("pos") == 1, F.col("airline"))).alias("leader"),
        F.sum(F.when(F.col("pos") == 1, F.col("tot_passengers"))).alias("v1"),
        F.sum(F.when(F.col("pos") == 2, F.col("tot_passengers"))).alias("v2"),
    )
    totals = vol.groupBy(*ROUTE).agg(F.sum("tot_passengers").alias("total"))
    joined = per_route.join(totals, list(ROUTE)).where(F.col("total") > 0)
    t = F.col("total").cast("double")
    return joined.select(
        *ROUTE,
        "leader",
        (F.col("v1").cast("double") * 100.0 / t).alias("leader_share"),
        (F.coalesce(F.col("v2"), F.lit(0)).cast("double") * 100.0 / t).alias("runner_up_share"),
    )


def passenger_weighted_hhi(lines: DataFrame) -> DataFrame:
    """Per year: routes with a positive total, their plain mean HHI and the passenger-weighted mean."""
    vol = route_volume(
        lines,
        route=("year", "origin_airport_id", "dest_airport_id"),
        firm="airline_id",
        firm_alias="airline_id",
    )
    sums = route_sums(vol, route=("year", "origin_airport_id", "dest_airport_id")).where(
        F.col("total") > 0
    )
    hhi = hhi_value(F.col("sum_squares"), F.col("total"))
    return (
        sums.select("year", "total", hhi.alias("hhi"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("routes"),
            F.avg("hhi").alias("mean_hhi"),
            (F.sum(F.col("total").cast("double") * F.col("hhi")) / F.sum(F.col("total").cast("double"))).alias(
                "weighted_hhi"
            ),
        )
    )


def route_hhi_by_quarter(lines: DataFrame) -> DataFrame:
    """Rounded HHI, total passengers and carriers of every airport-id route in every quarter."""
    keys = ("year", "quarter", "origin_airport_id", "dest_airport_id")
    vol = route_volume(
        lines.where(F.col("quarter").isNotNull()), route=keys, firm="airline_id", firm_alias="airline_id"
    )
    sums = route_sums(vol, route=keys)
    return sums.select(
        *keys,
        F.col("total").alias("total_passengers"),
        F.col("carriers").cast("bigint").alias("carriers"),
        hhi_rounded(F.col("sum_squares"), F.col("total")).alias("hhi"),
    )


def route_hhi_by_airport_pair(lines: DataFrame) -> DataFrame:
    """Rounded HHI per quarter with both directions of an airport pair as one market.

    ``airport_a`` is the smaller airport id of the pair and ``airport_b`` the larger;
    a carrier's volume on the market is its passengers in both directions. Next to
    the HHI it reports how many of the two directions have lines (a line from an
    airport to itself counts as one direction). Two aggregates, both combined
    within each task before their shuffle: (market, carrier), then market.
    """
    o, d = F.col("origin_airport_id"), F.col("dest_airport_id")
    keys = ("year", "quarter", "airport_a", "airport_b")
    pairs = lines.where(F.col("quarter").isNotNull()).select(
        "year", "quarter", "airline_id", "passengers",
        F.least(o, d).alias("airport_a"), F.greatest(o, d).alias("airport_b"),
        (o <= d).alias("_up"), (o > d).alias("_down"),
    )
    vol = pairs.groupBy(*keys, "airline_id").agg(
        F.sum("passengers").alias("v"), F.bool_or("_up").alias("_up"), F.bool_or("_down").alias("_down")
    )
    v = F.col("v")
    sums = vol.groupBy(*keys).agg(
        F.sum(v).alias("total"),
        F.sum(wide(v) * wide(v)).alias("sum_squares"),
        F.count(F.lit(1)).alias("carriers"),
        F.bool_or("_up").alias("_up"),
        F.bool_or("_down").alias("_down"),
    )
    return sums.select(
        *keys,
        F.col("total").alias("total_passengers"),
        F.col("carriers").cast("bigint").alias("carriers"),
        (F.col("_up").cast("bigint") + F.col("_down").cast("bigint")).alias("directions"),
        hhi_rounded(F.col("sum_squares"), F.col("total")).alias("hhi"),
    )


def host_rounded_hhi(vol: DataFrame, route: Sequence[str] = ROUTE, volume: str = "tot_passengers") -> DataFrame:
    """HHI as a SQL host with four-place decimal division produces it.

    Such a host types ``100 * v / T`` over integers as a decimal with four places,
    rounded half up, and squares that rounded share. The shares are kept as exact
    integers in units of 10^-4, their squares in units of 10^-8, and the sum is
    rounded half up to a whole number. Routes with a zero or NULL total give NULL.
    """
    w = Window.partitionBy(*route)
    t = wide(F.sum(volume).over(w))
    v = wide(F.col(volume))
    share_e4 = F.when(t != 0, F.call_function("div", v * 2_000_000 + t, t * 2))
    squared = vol.select(*route, (wide(share_e4) * wide(share_e4)).alias("sq_e8"))
    summed = squared.groupBy(*route).agg(F.sum("sq_e8").alias("s"))
    return summed.select(
        *route,
        F.call_function("div", F.col("s") * 2 + 100_000_000, F.lit(200_000_000).cast("decimal(38,0)"))
        .cast("bigint")
        .alias("hhi"),
    )


__all__ = [
    "route_volume",
    "market_totals",
    "market_share",
    "route_sums",
    "route_hhi",
    "concentration_summary",
    "hhi_band",
    "hhi_band_distribution",
    "market_leaders",
    "passenger_weighted_hhi",
    "route_hhi_by_quarter",
    "host_rounded_hhi",
    "mean_round2",
]
