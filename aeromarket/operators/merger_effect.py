"""What became of fares after a merger, compared with similar routes that it didn't touch.

Each request counts as a merger that was completed when its period ended. Fares on the routes
that both parties flew may have moved for reasons that all routes share, such as fuel prices.
So each of these routes is matched with the one most like it, by traffic and distance, on which
neither party was seen, and the difference between their changes is the effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromarket.functions.exact import wide
from aeromarket.functions.periods import quarter_index
from aeromarket.operators.fares import AIRPORT_ROUTE, paid
from aeromarket.operators.joins import checked_broadcast
from aeromarket.operators.matching import nearest


def request_quarters(proposals: DataFrame, carriers: DataFrame, after: int = 4) -> DataFrame:
    """The quarters of each request for scheduled service: proposal_id, both names, at, and whether before the merger.

    The ``after`` quarters that follow the period come after the merger. Requests count if both
    names are those of carriers, and different. A period that runs backwards has no quarters.
    """
    names = checked_broadcast(carriers.select("carrier_name").distinct())
    first, last = quarter_index("start_year", "start_quarter"), quarter_index("end_year", "end_quarter")
    sound = proposals.where((F.col("service_class") == "F") & (F.col("acquirer_name") != F.col("target_name")) & (first <= last))
    for party in ("acquirer_name", "target_name"):
        sound = sound.join(names.withColumnRenamed("carrier_name", party), party, "left_semi")
    return sound.select(
        "proposal_id", "acquirer_name", "target_name", last.alias("last"), F.explode(F.sequence(first, last + after)).alias("at")
    ).select("proposal_id", "acquirer_name", "target_name", "at", (F.col("at") <= F.col("last")).alias("before"))


def route_changes(scheduled: DataFrame, survey: DataFrame, quarters: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per request and route with traffic and with fares before and after: the change in percent and each party's presence.

    x and y are the logarithms of the route's passengers and miles before the merger.
    """
    names = checked_broadcast(carriers.select("airline_id", F.col("carrier_name").alias("carrier")))
    quarters = checked_broadcast(quarters)
    keys = ["proposal_id", *AIRPORT_ROUTE]
    sums = paid(survey).groupBy("airline_id", *AIRPORT_ROUTE, quarter_index().alias("at")).agg(
        F.sum(wide(F.col("fare_cents")) * F.col("passengers")).alias("cents"), F.sum("passengers").alias("n")
    )
    before = F.col("before")

    def fare(side: Column) -> Column:
        return F.sum(F.when(side, F.col("cents"))).cast("double") / F.sum(F.when(side, F.col("n")))

    def seen(party: str, side: Column) -> Column:
        return F.coalesce(F.bool_or((F.col("carrier") == F.col(party)) & side), F.lit(False))

    fares = sums.join(names, "airline_id", "left").join(quarters, "at").groupBy(*keys).agg(
        fare(before).alias("fare_before"), fare(~before).alias("fare_after"),
        (seen("acquirer_name", before) & seen("target_name", before)).alias("affected"),
        (seen("acquirer_name", F.lit(True)) | seen("target_name", F.lit(True))).alias("touched"),
    ).where("fare_before is not null and fare_after is not null and (affected or not touched)")
    traffic = scheduled.groupBy(*AIRPORT_ROUTE, quarter_index().alias("at")).agg(F.sum("passengers").alias("v"), F.max("distance").alias("miles"))
    traffic = traffic.join(quarters.where("before").select("proposal_id", "at"), "at").groupBy(*keys).agg(
        F.sum("v").alias("passengers"), F.max("miles").alias("miles")
    ).where("passengers > 0 and miles > 0")
    return fares.join(traffic, keys).select(
        *keys, "affected", (100 * (F.col("fare_after") / F.col("fare_before") - 1)).alias("change"),
        F.log(F.col("passengers").cast("double")).alias("x"), F.log(F.col("miles").cast("double")).alias("y"),
    )


def match_routes(changes: DataFrame) -> DataFrame:
    """Each affected route with the untouched one most like it, and both changes."""
    routes = changes.drop("affected")
    found = nearest(routes.where(changes.affected), routes.where(~changes.affected), "proposal_id", AIRPORT_ROUTE)
    return found.select(
        "proposal_id", *AIRPORT_ROUTE, "change",
        *[F.col(f"match.{c}").alias(f"matched_{c}") for c in (*AIRPORT_ROUTE, "change")],
    )


def fare_effect(matches: DataFrame) -> DataFrame:
    """Per request: its affected routes, their mean change, that of their matches, and the difference."""
    own, other = F.avg("change"), F.avg("matched_change")
    return matches.groupBy("proposal_id").agg(
        F.count(F.lit(1)).alias("routes"), own.alias("affected_change"), other.alias("matched_change"), (own - other).alias("effect")
    )
