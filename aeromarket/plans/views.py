"""Publishing intermediate results of a screen as named session views.

A published view is a lazy plan registered under a name, so ``spark.sql`` can
query it and later views can read it; publishing costs nothing until it is read.
Names carry a prefix so that two screens in one session do not overwrite each
other's views. To keep a result beyond the session, write it as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromarket.functions.exact import hhi_rounded
from aeromarket.operators import concentration as conc
from aeromarket.operators import merger
from aeromarket.operators.overlap import carrier_routes, route_overlap


def publish(views: dict[str, DataFrame], prefix: str = "") -> dict[str, DataFrame]:
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return views


def overlap_views(scoped: DataFrame, a: str, b: str, prefix: str = "screen_") -> dict[str, DataFrame]:
    """Each party's distinct routes and the routes they share."""
    return publish(
        {
            "acquirer_routes": carrier_routes(scoped, a),
            "target_routes": carrier_routes(scoped, b),
            "route_overlap": route_overlap(scoped, a, b),
        },
        prefix,
    )


def concentration_views(scoped: DataFrame, a: str, b: str, prefix: str = "screen_") -> dict[str, DataFrame]:
    """Route volume, totals, shares, route HHI, and the HHI of shared routes, highest first."""
    vol = conc.route_volume(scoped)
    sums = merger.shared_only(merger.party_sums(vol, a, b))
    shared = sums.select(*conc.ROUTE, hhi_rounded(F.col("sum_squares"), F.col("total")).alias("hhi"))
    return publish(
        {
            "route_volume": vol,
            "market_totals": conc.market_totals(vol),
            "market_share": conc.market_share(vol),
            "route_hhi": conc.route_hhi(vol),
            "overlap_hhi": shared.orderBy(F.desc_nulls_last("hhi")),
        },
        prefix,
    )


def merger_views(scoped: DataFrame, a: str, b: str, prefix: str = "screen_") -> dict[str, DataFrame]:
    """Merged route volume, totals, shares, post-merger HHI, and per-route change in HHI."""
    merged = merger.merge_carriers(scoped, a, b)
    return publish(
        {
            "merged_route_volume": merged,
            "merged_market_totals": conc.market_totals(merged),
            "merged_market_share": conc.market_share(merged),
            "merged_route_hhi": merger.merged_route_hhi(scoped, a, b),
            "hhi_change": merger.hhi_change(scoped, a, b),
        },
        prefix,
    )
