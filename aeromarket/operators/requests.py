"""Merger requests: checking them on arrival, and what became of their routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromarket.functions.text import loose_key
from aeromarket.operators.concentration import NAME, ROUTE
from aeromarket.operators.curation import SERVICE_CLASSES


def request_problems(proposals: DataFrame, carriers: DataFrame) -> DataFrame:
    """The requests with acquirer_id, target_id and their first problem (NULL for a sound request).

    Names match a carrier's current name whatever their case and end spaces. A name that
    several carriers bear resolves to none. A missing year or quarter is a bad period.
    """
    named = carriers.groupBy(loose_key(F.col("carrier_name")).alias("name")).agg(
        F.when(F.count(F.lit(1)) == 1, F.max("airline_id")).alias("id")
    )
    found = proposals
    for party in ("acquirer", "target"):
        ids = named.select(F.col("name").alias(f"_{party}"), F.col("id").alias(f"{party}_id"))
        found = found.join(ids, loose_key(F.col(f"{party}_name")) == F.col(f"_{party}"), "left").drop(f"_{party}")
    start = F.col("start_year") * 4 + F.col("start_quarter")
    end = F.col("end_year") * 4 + F.col("end_quarter")
    sound_period = F.col("start_quarter").between(1, 4) & F.col("end_quarter").between(1, 4) & (start <= end)
    problem = (
        F.when(F.col("acquirer_id").isNull() | F.col("target_id").isNull(), "unknown_carrier")
        .when(F.col("acquirer_id") == F.col("target_id"), "same_carrier")
        .when(~F.coalesce(sound_period, F.lit(False)), "bad_period")
        .when(~F.coalesce(F.col("service_class").isin(*SERVICE_CLASSES), F.lit(False)), "bad_class")
    )
    return found.withColumn("problem", problem)


def abandoned_routes(quarterly: DataFrame, proposals: DataFrame, within: int = 4) -> DataFrame:
    """Routes that a request's merged carrier flew in its period and last served soon after.

    ``quarterly`` holds carrier volumes per (year, quarter, class, origin, dest, name).
    The last quarter served lies in the ``within`` quarters that begin with the request's
    end quarter, and before the latest quarter of the table, where a route can't yet be
    told to be given up. Lines without passengers are service too.
    """
    flown = quarterly.where(
        F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("quarter").between(1, 4)
    ).withColumn("at", F.col("year") * 4 + F.col("quarter"))
    parties = proposals.select(
        "proposal_id",
        F.col("service_class").alias("class"),
        (F.col("start_year") * 4 + F.col("start_quarter")).alias("start"),
        (F.col("end_year") * 4 + F.col("end_quarter")).alias("end"),
        F.explode(F.array_distinct(F.array("acquirer_name", "target_name"))).alias(NAME),
    )
    in_period = F.col("at").between(F.col("start"), F.col("end"))
    routes = flown.join(parties, ["class", NAME]).groupBy("proposal_id", "end", *ROUTE).agg(
        F.max("at").alias("last"),
        F.bool_or(in_period).alias("served"),
        F.coalesce(F.sum(F.when(in_period, F.col("v"))), F.lit(0)).alias("period_passengers"),
    )
    newest = flown.agg(F.max("at")).scalar()
    last_year = F.floor((F.col("last") - 1) / 4).cast("int")
    return routes.where(
        F.col("served")
        & F.col("last").between(F.col("end"), F.col("end") + within - 1)
        & (F.col("last") < newest)
    ).select(
        "proposal_id", *ROUTE,
        last_year.alias("last_year"),
        (F.col("last") - 4 * last_year).alias("last_quarter"),
        "period_passengers",
    )
