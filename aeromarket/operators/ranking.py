"""Carrier and route rankings.

A rank is 1 plus the number of groups with a strictly larger total, so ties share
a rank and leave a gap. Top-k cuts use an explicit tie-break on the group keys.
A row's rank depends only on rows ranked above it, so the cut is taken first and
the rank computed over the kept rows only; for per-group cuts, the filter on
row_number lets Spark drop rows below the cut in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by_volume(
    scoped: DataFrame,
    keys: Sequence[str | Column] | None = None,
    n: int = 10,
    volume: str = "passengers",
    total_alias: str = "originating_passengers",
    rank_alias: str = "passenger_rank",
) -> DataFrame:
    """The ``n`` groups with the largest totals, with rank, in rank order.

    NULL totals sort and rank after all others; ties are cut by the group keys.
    The default groups are carrier code and name as stored.
    """
    if keys is None:
        keys = [
            F.col("unique_carrier").alias("carrier_code"),
            F.col("unique_carrier_name").alias("carrier_name"),
        ]
    agg = scoped.groupBy(*keys).agg(F.sum(volume).alias(total_alias))
    key_names = [c for c in agg.columns if c != total_alias]
    order = [F.desc_nulls_last(total_alias), *[F.asc(k) for k in key_names]]
    top = agg.orderBy(*order).limit(n)
    ranked = top.withColumn(rank_alias, F.rank().over(Window.orderBy(F.desc_nulls_last(total_alias))))
    return ranked.select(*key_names, total_alias, rank_alias).orderBy(*order)


def top_per_group(
    agg: DataFrame,
    group: Sequence[str],
    total: str,
    tie_break: Sequence[str],
    n: int,
    rank_alias: str = "rank",
) -> DataFrame:
    """The ``n`` first rows of every group by ``total`` descending (NULLs last), then ``tie_break``."""
    cut = Window.partitionBy(*group).orderBy(F.desc_nulls_last(total), *[F.asc(c) for c in tie_break])
    top = agg.withColumn("_pos", F.row_number().over(cut)).where(F.col("_pos") <= n).drop("_pos")
    rank = Window.partitionBy(*group).orderBy(F.desc_nulls_last(total))
    return top.withColumn(rank_alias, F.rank().over(rank))


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    rank_alias: str = "rank",
    buckets: int = 64,
    accuracy: int = 10_000,
) -> DataFrame:
    """``rank()`` over ``partitionBy(group).orderBy(desc_nulls_last(value))``, without one task per group.

    A plain window sorts each group in one task; when a group (all airports of a
    year, say) grows with the data, that task grows with it. Here each group's
    values are cut into ``buckets`` value ranges at approximate quantiles, and a
    row's rank is 1 + the rows of its group in higher ranges + its rank inside its
    range minus 1. Equal values always fall into one range, and a higher range
    holds strictly larger values, so ties keep a shared rank and the result equals
    the plain window exactly; only the range sizes are approximate. NULL values form
    the lowest range and rank last.
    """
    quantiles = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*group).agg(F.percentile_approx(value, quantiles, accuracy).alias("_bounds"))
    v = F.col(value)
    bucket = F.when(v.isNull(), F.lit(-1)).otherwise(
        F.coalesce(F.size(F.filter("_bounds", lambda b: b < v)), F.lit(0))
    )
    keyed = df.join(bounds, list(group), "left").withColumn("_bucket", bucket).drop("_bounds")
    sizes = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy(*group).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_above", F.coalesce(F.sum("_n").over(higher), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*group, "_bucket").orderBy(F.desc_nulls_last(value))
    return (
        keyed.join(offsets, [*group, "_bucket"])
        .withColumn(rank_alias, (F.col("_above") + F.rank().over(inside)).cast("int"))
        .drop("_bucket", "_above")
    )


def carrier_ranking_by_year(lines: DataFrame, n: int = 10) -> DataFrame:
    """Per year, the ``n`` carriers (code and name as stored) with most passengers."""
    agg = lines.groupBy(
        "year", F.col("unique_carrier").alias("carrier_code"), F.col("unique_carrier_name").alias("carrier_name")
    ).agg(F.sum("passengers").alias("passengers"))
    return top_per_group(agg, ["year"], "passengers", ["carrier_code", "carrier_name"], n)


def carrier_rank_changes(lines: DataFrame) -> DataFrame:
    """Each carrier's passengers and rank per year, with the previous year's and the growth."""
    agg = lines.groupBy("year", "airline_id").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers")
    )
    ranked = agg.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.desc("passengers"))))
    w = Window.partitionBy("airline_id").orderBy("year")
    follows = F.lag("year").over(w) == F.col("year") - 1
    prev_p = F.when(follows, F.lag("passengers").over(w))
    prev_r = F.when(follows, F.lag("rank").over(w))
    out = ranked.withColumn("prev_passengers", prev_p).withColumn("prev_rank", prev_r)
    growth = F.when(
        F.col("prev_passengers") != 0,
        (F.col("passengers") - F.col("prev_passengers")).cast("double") * 100.0 / F.col("prev_passengers"),
    )
    return out.withColumn("growth_pct", growth)


def busiest_routes(lines: DataFrame, n: int = 20) -> DataFrame:
    """Per year, the ``n`` airport-id routes with most passengers, with their carriers and rank."""
    agg = lines.groupBy("year", "origin_airport_id", "dest_airport_id").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers"),
        F.count_distinct("airline_id").alias("carriers"),
    )
    return top_per_group(agg, ["year"], "passengers", ["origin_airport_id", "dest_airport_id"], n)


def national_carrier_shares(lines: DataFrame) -> DataFrame:
    """Per (year, airline_id): passengers, share of the year's total and the year's national HHI."""
    agg = lines.groupBy("year", "airline_id").agg(F.sum("passengers").alias("passengers"))
    w = Window.partitionBy("year")
    total = F.sum("passengers").over(w)
    ss = F.sum(F.col("passengers").cast("double") * F.col("passengers").cast("double")).over(w)
    return agg.select(
        "year",
        "airline_id",
        "passengers",
        F.when(total != 0, F.col("passengers").cast("double") * 100.0 / total).alias("share"),
        F.when(total != 0, ss * 10000.0 / (total.cast("double") * total.cast("double"))).alias("national_hhi"),
    )
