"""Merger screening: HHI before and after one carrier takes over another.

Folding carrier b into carrier a changes a route's sum of squared volumes from
SS to SS + 2 * va * vb and leaves its total T alone, so the post-merger HHI is
10000 * (SS + 2 * va * vb) / T^2. The screen therefore needs, per route, only
T, SS, the parties' volumes and whether each party has a line there: one scan,
an aggregate to (route, carrier) and an aggregate to the route, with no join and
no window. A party with lines whose passengers are all 0 or NULL still competes
on the route; its volume counts as 0.

The rounded values follow the screen's published convention: both HHIs are
rounded to whole numbers before they are subtracted, compared or averaged, and
thresholds are strict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromarket.functions.exact import hhi_rounded, hhi_value, mean_round2, percent_round2, wide
from aeromarket.operators.concentration import NAME, ROUTE, route_volume

HHI_LEVEL = 2500  # post-merger HHI above which a market is highly concentrated
DELTA_LEVEL = 200  # HHI increase above which a merger in such a market is presumed illegal


def relabel(firm: Column, acquirer: str | Column, target: str | Column) -> Column:
    """The firm column with the target's exact name replaced by the acquirer's."""
    a = acquirer if isinstance(acquirer, Column) else F.lit(acquirer)
    b = target if isinstance(target, Column) else F.lit(target)
    return F.when(firm == b, a).otherwise(firm)


def merge_carriers(
    lines: DataFrame, acquirer: str, target: str, route: Sequence[str] = ROUTE, firm: str = NAME
) -> DataFrame:
    """Route volume with the target folded into the acquirer: origin, dest, merged_airline, tot_passengers."""
    return route_volume(lines, route, relabel(F.col(firm), acquirer, target), "merged_airline")


def party_sums(
    vol: DataFrame,
    acquirer: str | Column,
    target: str | Column,
    route: Sequence[str] = ROUTE,
    firm: str = "airline",
    volume: str = "tot_passengers",
) -> DataFrame:
    """Per route: total, sum of squares, the parties' volumes and presence flags.

    ``vol`` holds one row per (route, carrier). The parties may be literals or
    columns of ``vol`` (one screen per proposal).
    """
    a = acquirer if isinstance(acquirer, Column) else F.lit(acquirer)
    b = target if isinstance(target, Column) else F.lit(target)
    v, name = F.col(volume), F.col(firm)
    is_a = F.coalesce(name == a, F.lit(False))
    is_b = F.coalesce(name == b, F.lit(False))
    return vol.groupBy(*route).agg(
        F.sum(v).alias("total"),
        F.sum(wide(v) * wide(v)).alias("sum_squares"),
        F.coalesce(F.sum(F.when(is_a, v)), F.lit(0)).alias("va"),
        F.coalesce(F.sum(F.when(is_b, v)), F.lit(0)).alias("vb"),
        F.bool_or(is_a).alias("has_a"),
        F.bool_or(is_b).alias("has_b"),
    )


def with_merger_hhi(sums: DataFrame, same_party: Column | None = None) -> DataFrame:
    """Adds pre_hhi, post_hhi (rounded) and delta_hhi = post_hhi - pre_hhi.

    When both parties are one carrier (``same_party`` true) nothing merges and post = pre.
    """
    cross = wide(F.col("va")) * wide(F.col("vb")) * 2
    if same_party is not None:
        cross = F.when(same_party, F.lit(0).cast("decimal(38,0)")).otherwise(cross)
    pre = hhi_rounded(F.col("sum_squares"), F.col("total"))
    post = hhi_rounded(wide(F.col("sum_squares")) + cross, F.col("total"))
    return (
        sums.withColumn("pre_hhi", pre)
        .withColumn("post_hhi", post)
        .withColumn("delta_hhi", F.col("post_hhi") - F.col("pre_hhi"))
    )


def shared_only(sums: DataFrame, route: Sequence[str] = ROUTE) -> DataFrame:
    """Routes where both parties have a line; NULL route keys never count as shared."""
    cond = F.col("has_a") & F.col("has_b")
    for c in route:
        cond = cond & F.col(c).isNotNull()
    return sums.where(cond)


def on_shared_routes(vol: DataFrame, a: str, b: str, route: Sequence[str] = ROUTE, firm: str = "airline") -> DataFrame:
    """The rows of ``vol``, one per route and carrier, on routes where both parties have a line."""
    w = Window.partitionBy(*route)
    flags = {"has_a": F.bool_or(F.col(firm) == a).over(w), "has_b": F.bool_or(F.col(firm) == b).over(w)}
    return shared_only(vol.withColumns(flags), route).drop(*flags)


def merger_routes(
    scoped: DataFrame,
    acquirer: str,
    target: str,
    route: Sequence[str] = ROUTE,
    firm: str = NAME,
    group: Sequence[str] = (),
) -> DataFrame:
    """Shared routes of the two parties with T, SS, va, vb and the rounded HHIs.

    ``group`` adds leading keys (such as year and quarter) that split the screen.
    """
    keys = [*group, *route]
    vol = route_volume(scoped, keys, firm)
    sums = shared_only(party_sums(vol, acquirer, target, keys), route)
    return with_merger_hhi(sums, F.lit(acquirer == target))


def hhi_change(
    scoped: DataFrame, acquirer: str, target: str, route: Sequence[str] = ROUTE, firm: str = NAME
) -> DataFrame:
    """Per shared route: origin, dest, pre_hhi, post_hhi, delta_hhi."""
    return merger_routes(scoped, acquirer, target, route, firm).select(
        *route, "pre_hhi", "post_hhi", "delta_hhi"
    )


def flagged(level: int | Column = HHI_LEVEL, delta: int | Column = DELTA_LEVEL) -> Column:
    """Post-merger HHI above ``level`` and an increase above ``delta``; NULL fails."""
    return F.coalesce((F.col("post_hhi") > level) & (F.col("delta_hhi") > delta), F.lit(False))


def merger_screen(change: DataFrame, level: int = HHI_LEVEL, delta: int = DELTA_LEVEL) -> DataFrame:
    """One row: shared routes, mean HHIs to two places, routes presumed illegal and their percentage.

    The count of presumed-illegal routes is NULL, not 0, when no route qualifies, and
    so is its percentage; means skip routes whose HHI is undefined.
    """
    illegal = F.sum(F.when(flagged(level, delta), F.lit(1))).cast("bigint")
    n = F.count(F.lit(1))
    return change.agg(
        n.alias("total_overlapping_markets"),
        mean_round2(F.col("pre_hhi")).alias("avg_pre_merger_hhi"),
        mean_round2(F.col("post_hhi")).alias("avg_post_merger_hhi"),
        mean_round2(F.col("delta_hhi")).alias("avg_delta_hhi"),
        illegal.alias("presumptively_illegal"),
        percent_round2(illegal, n).alias("pct_presumptively_illegal"),
    )


def grouped_screen(
    routes: DataFrame, group: Sequence[str], level: int = HHI_LEVEL, delta: int = DELTA_LEVEL
) -> DataFrame:
    """The screen's summary per group: shared routes, mean HHIs and flagged routes (0 if none)."""
    return routes.groupBy(*group).agg(
        F.count(F.lit(1)).alias("shared_routes"),
        mean_round2(F.col("pre_hhi")).alias("avg_pre_hhi"),
        mean_round2(F.col("post_hhi")).alias("avg_post_hhi"),
        mean_round2(F.col("delta_hhi")).alias("avg_delta_hhi"),
        F.count_if(flagged(level, delta)).alias("flagged"),
    )


def merger_affected_passengers(
    scoped: DataFrame, acquirer: str, target: str, level: int = HHI_LEVEL, delta: int = DELTA_LEVEL
) -> DataFrame:
    """Flagged shared routes with their total and both parties' passengers."""
    routes = merger_routes(scoped, acquirer, target)
    return routes.where(flagged(level, delta)).select(
        *ROUTE,
        F.col("total").alias("route_passengers"),
        F.col("va").cast("bigint").alias("passengers_a"),
        F.col("vb").cast("bigint").alias("passengers_b"),
        "pre_hhi",
        "post_hhi",
    )


def threshold_grid(
    change: DataFrame, levels: Sequence[int] = (1800, 2500), deltas: Sequence[int] = (100, 200)
) -> DataFrame:
    """Routes presumed illegal, and their percentage, for every pair of thresholds.

    All pairs are counted in one pass over the shared routes; one row per pair is
    returned even when nothing is shared.
    """
    n = F.count(F.lit(1))
    aggs = []
    for lv in levels:
        for dl in deltas:
            k = F.count_if(flagged(lv, dl))
            aggs.append(F.struct(F.lit(lv).alias("hhi_level"), F.lit(dl).alias("delta_level"),
                                 k.alias("routes"), percent_round2(k, n).alias("pct")))
    row = change.agg(F.array(*aggs).alias("grid"))
    return row.select(F.inline("grid")).select(
        F.col("hhi_level").cast("int"), F.col("delta_level").cast("int"),
        F.col("routes").cast("bigint"), F.col("pct"))


def merged_route_hhi(
    scoped: DataFrame, acquirer: str, target: str, route: Sequence[str] = ROUTE, firm: str = NAME
) -> DataFrame:
    """Unrounded post-merger HHI of every route with a positive total."""
    vol = route_volume(scoped, route, firm)
    sums = party_sums(vol, acquirer, target, route)
    cross = F.lit(0) if acquirer == target else wide(F.col("va")) * wide(F.col("vb")) * 2
    post = hhi_value(wide(F.col("sum_squares")) + cross, F.col("total"))
    return sums.select(*route, post.alias("post_hhi")).where(F.col("post_hhi").isNotNull())


def pairwise_screen(scoped: DataFrame, level: int = HHI_LEVEL, delta: int = DELTA_LEVEL) -> DataFrame:
    """Screen every pair of carriers sharing a route, as if one acquired the other.

    A route's carriers come from the (route, carrier) aggregate, so a pair is formed
    only between carriers present on the same route; the number of pairs per route is
    bounded by the number of carrier names, not by the number of lines.
    """
    lines = scoped.where(
        F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col(NAME).isNotNull()
    )
    vol = route_volume(lines)
    sums = vol.groupBy(*ROUTE).agg(
        F.sum("tot_passengers").alias("total"),
        F.sum(wide(F.col("tot_passengers")) * wide(F.col("tot_passengers"))).alias("sum_squares"),
    )
    left = vol.select(*ROUTE, F.col("airline").alias("carrier_a"), F.col("tot_passengers").alias("va"))
    right = vol.select(*ROUTE, F.col("airline").alias("carrier_b"), F.col("tot_passengers").alias("vb"))
    pairs = left.join(right, list(ROUTE)).where(F.col("carrier_a") < F.col("carrier_b"))
    pairs = pairs.join(sums, list(ROUTE)).select(
        "carrier_a", "carrier_b", "total", "sum_squares",
        F.coalesce(F.col("va"), F.lit(0)).alias("va"),
        F.coalesce(F.col("vb"), F.lit(0)).alias("vb"),
    )
    routes = with_merger_hhi(pairs)
    summary = grouped_screen(routes, ["carrier_a", "carrier_b"], level, delta)
    return summary.withColumnRenamed("flagged", "flagged_routes")


def proposal_routes(quarterly: DataFrame, proposals: DataFrame) -> DataFrame:
    """Shared routes of every merger request, with its own scope, parties and thresholds.

    ``quarterly`` holds carrier volumes per (year, quarter, class, origin, dest,
    unique_carrier_name); it is the fact table reduced once, and every request then
    selects its quarters and class from it. A request whose start lies after its end,
    or whose class is NULL, selects nothing.

    Each request's shared routes are found first from its two parties' rows alone
    (an equi-join on class and carrier name); only those routes are then joined
    with every carrier's volume. A route no request shares is never expanded, so
    the join grows with the shared routes, not with routes times requests.
    """
    p = proposals.select(
        "proposal_id", "acquirer_name", "target_name", "start_year", "start_quarter",
        "end_year", "end_quarter", "service_class", "hhi_level", "delta_level",
    ).withColumns({
        "_start": F.col("start_year") * 4 + F.col("start_quarter"),
        "_end": F.col("end_year") * 4 + F.col("end_quarter"),
    })
    q = quarterly.where(F.col("origin").isNotNull() & F.col("dest").isNotNull()).withColumn(
        "_idx", F.col("year") * 4 + F.col("quarter")
    )
    in_period = (F.col("_idx") >= F.col("_start")) & (F.col("_idx") <= F.col("_end"))

    parties = p.select(
        "proposal_id", F.col("service_class").alias("class"), "_start", "_end",
        F.col("acquirer_name"), F.col("target_name"),
        F.explode(F.array("acquirer_name", "target_name")).alias(NAME),
    ).distinct()
    # Two rows per request: the planner sizes this side from the request table's
    # statistics and broadcasts it while it is small.
    party_rows = q.select("class", NAME, "origin", "dest", "_idx").join(
        parties, ["class", NAME]
    ).where(in_period)
    shared = party_rows.groupBy("proposal_id", *ROUTE).agg(
        F.bool_or(F.col(NAME) == F.col("acquirer_name")).alias("has_a"),
        F.bool_or(F.col(NAME) == F.col("target_name")).alias("has_b"),
    ).where(F.col("has_a") & F.col("has_b")).select("proposal_id", *ROUTE)

    # The shared routes' size is known only at run time: the planner shuffles the
    # join on the route, and adaptive execution broadcasts the side once measured small.
    scoped = shared.join(p, "proposal_id")
    joined = q.join(scoped, [*ROUTE]).where(
        (F.col("class") == F.col("service_class")) & in_period
    )
    vol = joined.groupBy(
        "proposal_id", "acquirer_name", "target_name", "hhi_level", "delta_level",
        "origin", "dest", "unique_carrier_name",
    ).agg(F.sum("v").alias("tot_passengers")).withColumnRenamed("unique_carrier_name", "airline")
    keys = ["proposal_id", "acquirer_name", "target_name", "hhi_level", "delta_level", *ROUTE]
    sums = party_sums(vol, F.col("acquirer_name"), F.col("target_name"), route=keys)
    return with_merger_hhi(shared_only(sums), F.col("acquirer_name") == F.col("target_name"))


def proposal_screens(routes: DataFrame, proposals: DataFrame) -> DataFrame:
    """The merger screen's summary row for every request; requests with no shared route give 0 and NULLs."""
    lv, dl = F.col("hhi_level"), F.col("delta_level")
    illegal = F.sum(F.when(flagged(lv, dl), F.lit(1))).cast("bigint")
    n = F.count(F.lit(1))
    summary = routes.groupBy("proposal_id").agg(
        n.alias("total_overlapping_markets"),
        mean_round2(F.col("pre_hhi")).alias("avg_pre_merger_hhi"),
        mean_round2(F.col("post_hhi")).alias("avg_post_merger_hhi"),
        mean_round2(F.col("delta_hhi")).alias("avg_delta_hhi"),
        illegal.alias("presumptively_illegal"),
        percent_round2(illegal, n).alias("pct_presumptively_illegal"),
    )
    ids = proposals.select("proposal_id")
    return ids.join(summary, "proposal_id", "left").select(
        "proposal_id",
        F.coalesce(F.col("total_overlapping_markets"), F.lit(0)).cast("bigint").alias("total_overlapping_markets"),
        "avg_pre_merger_hhi", "avg_post_merger_hhi", "avg_delta_hhi",
        "presumptively_illegal", "pct_presumptively_illegal",
    )


def requested_lines(lines: DataFrame, proposals: DataFrame) -> DataFrame:
    """Lines in the years and classes that any merger request covers.

    Both bounds are values of one aggregate over the requests, so they reach the scan.
    """
    asked = proposals.agg(
        F.min("start_year").alias("first"),
        F.max("end_year").alias("last"),
        F.collect_set("service_class").alias("classes"),
    ).first()
    return lines.where(F.col("year").between(asked["first"], asked["last"]) & F.col("class").isin(asked["classes"]))


def quarterly_carrier_volume(lines: DataFrame) -> DataFrame:
    """Carrier volume per (year, quarter, class, origin, dest, name): the fact table reduced once."""
    return lines.groupBy("year", "quarter", "class", "origin", "dest", NAME).agg(
        F.sum("passengers").alias("v")
    )


__all__ = [
    "HHI_LEVEL",
    "DELTA_LEVEL",
    "relabel",
    "merge_carriers",
    "party_sums",
    "with_merger_hhi",
    "shared_only",
    "merger_routes",
    "hhi_change",
    "flagged",
    "merger_screen",
    "grouped_screen",
    "merger_affected_passengers",
    "threshold_grid",
    "merged_route_hhi",
    "pairwise_screen",
    "proposal_routes",
    "proposal_screens",
    "requested_lines",
    "quarterly_carrier_volume",
]
