"""Approximate distinct counts, quantiles and heavy routes.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): each task
builds a sketch of bounded size per group and sketches merge in the shuffle, so
a carrier with millions of routes costs a few kilobytes of state. Below a few
thousand distinct items the sketch still stores the items' coupons and its
estimate is exact; above, its relative standard error is 0.8 / sqrt(2^lg_k).

Quantiles use ``percentile_approx``, a mergeable quantile summary whose rank error
is at most n / accuracy.

Heavy routes need no sketch: the (year, route) aggregate is already far smaller
than the lines and combines map-side, so the routes above the threshold are
found exactly, which is within any approximate bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


LG_K = 14  # 2^14 buckets: 0.6% relative standard error, exact up to about 12,000 items


def _estimate(item, lg_k: int = LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(item, lg_k)).cast("bigint")


def approx_distinct_routes(lines: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per (year, airline_id): estimated number of distinct airport-id routes with a line."""
    route = F.concat_ws("|", F.col("origin_airport_id").cast("string"), F.col("dest_airport_id").cast("string"))
    return lines.groupBy("year", "airline_id").agg(_estimate(route, lg_k).alias("routes"))


def approx_carrier_airport_reach(lines: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per (year, airline_id): estimated distinct airports at either end, and the exact line count.

    One aggregate builds a sketch of origins, a sketch of destinations and the count;
    the two sketches are then merged per group, which gives the sketch of both ends
    without exploding every line into two rows or a second pass for the count.
    """
    agg = lines.groupBy("year", "airline_id").agg(
        F.hll_sketch_agg("origin_airport_id", lg_k).alias("_o"),
        F.hll_sketch_agg("dest_airport_id", lg_k).alias("_d"),
        F.count(F.lit(1)).alias("lines"),
    )
    airports = F.hll_sketch_estimate(F.hll_union("_o", "_d")).cast("bigint")
    return agg.select("year", "airline_id", airports.alias("airports"), "lines")


def approx_route_volume_quantiles(
    lines: DataFrame, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per year: the number of routes and approximate quantiles of yearly route passengers."""
    per_route = lines.groupBy("year", "origin_airport_id", "dest_airport_id").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("p")
    )
    agg = per_route.groupBy("year").agg(
        F.count(F.lit(1)).alias("routes"),
        F.percentile_approx("p", list(quantiles), accuracy).alias("qs"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(
        "year", "routes", *[F.col("qs")[i].cast("bigint").alias(n) for i, n in enumerate(names)]
    )


def heavy_routes(lines: DataFrame, fraction: float = 0.001) -> DataFrame:
    """Per year, the airport-id routes carrying at least ``fraction`` of the year's passengers.

    The year totals are one row per year of the table. They are not counted ahead
    (that would cost a pass over the lines); adaptive execution measures them once
    aggregated and broadcasts them to the route aggregate.
    """
    per_route = lines.groupBy("year", "origin_airport_id", "dest_airport_id").agg(
        F.sum("passengers").alias("p")
    )
    totals = per_route.groupBy("year").agg(F.sum("p").alias("total"))
    heavy = per_route.join(totals, "year").where(
        F.col("p").isNotNull() & (F.col("p") >= F.col("total") * F.lit(fraction))
    )
    return heavy.select(
        "year", "origin_airport_id", "dest_airport_id", F.col("p").cast("bigint").alias("est_passengers")
    )
