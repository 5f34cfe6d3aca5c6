"""Fares from the ticket survey, set beside market traffic.

The survey is a small sample: a carrier's mean fare on a route is weighted by the
sampled passengers, award tickets (fare 0) and unknown fares are left out, and many
services have no fare at all. Reports say how much traffic their fares cover, or give
NULL, instead of filling the gaps. Both tables are reduced to one row per carrier and
route before they are joined. All fares are in cents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromarket.functions.exact import hhi_value, wide
from aeromarket.functions.periods import quarter_index
from aeromarket.operators.joins import checked_broadcast

AIRPORT_ROUTE = ("origin_airport_id", "dest_airport_id")

# Below this share of their product, two variances leave no room for separate effects.
COLLINEAR = 1e-12
# Variance that rounding alone can give to equal values.
CONSTANT = 1e-24


def paid(survey: DataFrame) -> DataFrame:
    """Samples with a fare and passengers who paid it."""
    return survey.where((F.col("fare_cents") > 0) & (F.col("passengers") > 0))


def weighted_fare() -> Column:
    """Aggregate: the mean fare per sampled passenger."""
    revenue = F.sum(wide(F.col("fare_cents")) * F.col("passengers"))
    return revenue.cast("double") / F.sum("passengers")


def mean_fares(survey: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The mean fare of every group of samples that has one: keys, mean_fare."""
    return paid(survey).groupBy(*keys).agg(weighted_fare().alias("mean_fare"))


def revenue_market_share(scheduled: DataFrame, survey: DataFrame) -> DataFrame:
    """Each carrier's estimated revenue on a route and year, and its share of the route's revenue.

    A carrier without passengers earns 0 with or without a fare. If the revenue of one
    carrier is unknown, no share of that route and year is known.
    """
    market = ["year", *AIRPORT_ROUTE]
    keys = [*market, "airline_id"]
    traffic = scheduled.groupBy(*keys).agg(F.coalesce(F.sum("passengers"), F.lit(0)).alias("passengers"))
    revenue = F.when(F.col("passengers") == 0, F.lit(0.0)).otherwise(F.col("passengers") * F.col("mean_fare"))
    earned = traffic.join(mean_fares(survey, keys), keys, "left").withColumn("revenue", revenue)
    # One row per carrier of the route: a few dozen at most.
    route = Window.partitionBy(*market)
    total = F.sum("revenue").over(route)
    known = F.count("revenue").over(route) == F.count(F.lit(1)).over(route)
    return earned.withColumn("revenue_share", F.when(known & (total > 0), 100 * F.col("revenue") / total)).select(
        *keys, "passengers", "mean_fare", "revenue", "revenue_share"
    )


def carrier_yield(scheduled: DataFrame, survey: DataFrame) -> DataFrame:
    """Per year and carrier: passengers, the percentage with fares, and revenue per passenger-mile.

    The yield covers only the routes on which the carrier has a fare in that year.
    """
    keys = ["year", "airline_id", *AIRPORT_ROUTE]
    known = scheduled.where(F.col("passengers").isNotNull() & F.col("distance").isNotNull())
    routes = known.groupBy(*keys).agg(
        F.sum("passengers").alias("p"),
        F.sum(F.col("passengers") * F.col("distance")).alias("miles"),
    )
    fared = F.col("mean_fare").isNotNull()
    total = F.sum("p")
    miles = F.sum(F.when(fared, F.col("miles")))
    return routes.join(mean_fares(survey, keys), keys, "left").groupBy("year", "airline_id").agg(
        total.alias("passengers"),
        F.when(total != 0, 100.0 * F.coalesce(F.sum(F.when(fared, F.col("p"))), F.lit(0)) / total).alias("covered_pct"),
        F.when(miles != 0, F.sum(F.col("p") * F.col("mean_fare")) / miles).alias("yield_cents"),
    )


def fare_concentration(scheduled: DataFrame, survey: DataFrame) -> DataFrame:
    """Per year, least squares of ln(fare) on a route's HHI (0 to 1) and ln(miles).

    With two regressors the fit follows from the variances and covariances of the year's
    routes, which are ordinary aggregates. Coefficients are NULL where the routes don't
    determine them: fewer than three, all alike in one regressor, or on one line.
    """
    market = ["year", *AIRPORT_ROUTE]
    carriers = scheduled.groupBy(*market, "airline_id").agg(
        F.sum("passengers").alias("v"), F.max("distance").alias("miles")
    )
    routes = carriers.groupBy(*market).agg(
        F.sum("v").alias("total"), F.sum(wide(F.col("v")) * wide(F.col("v"))).alias("squares"),
        F.max("miles").alias("miles"),
    ).where((F.col("total") > 0) & (F.col("miles") > 0))
    points = routes.join(mean_fares(survey, market), market).select(
        "year",
        (hhi_value(F.col("squares"), F.col("total")) / 10000).alias("h"),
        F.log(F.col("miles")).alias("d"),
        F.log(F.col("mean_fare")).alias("y"),
    )
    moments = points.groupBy("year").agg(
        F.count(F.lit(1)).alias("routes"),
        *[F.avg(c).alias(f"mean_{c}") for c in "hdy"],
        *[F.var_pop(c).alias(f"{c}{c}") for c in "hdy"],
        *[F.covar_pop(a, b).alias(f"{a}{b}") for a, b in ("hd", "hy", "dy")],
        (F.min("y") < F.max("y")).alias("varied"),
    )
    hh, dd, yy, hd, hy, dy = (F.col(c) for c in ("hh", "dd", "yy", "hd", "hy", "dy"))
    free = hh * dd - hd * hd
    determined = (F.col("routes") >= 3) & (hh > CONSTANT) & (dd > CONSTANT) & (free > COLLINEAR * hh * dd)
    fitted = moments.withColumns({
        "hhi_effect": F.when(determined, (hy * dd - dy * hd) / free),
        "distance_effect": F.when(determined, (dy * hh - hy * hd) / free),
    })
    hhi, distance = F.col("hhi_effect"), F.col("distance_effect")
    return fitted.select(
        "year",
        "routes",
        (F.col("mean_y") - hhi * F.col("mean_h") - distance * F.col("mean_d")).alias("intercept"),
        "hhi_effect",
        "distance_effect",
        F.when(F.col("varied"), (hhi * hy + distance * dy) / yy).alias("r_squared"),
    )


def low_fare_loss(survey: DataFrame, proposals: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per merger request and route on which both parties have a fare: the fares, and the rise without the target.

    Only requests for scheduled service between two different names count. All airline ids
    of a carrier name are one carrier. The routes are found from the parties' samples
    first, so that other carriers' samples are joined only where both parties fly.
    """
    requests = checked_broadcast(
        proposals.where((F.col("service_class") == "F") & (F.col("acquirer_name") != F.col("target_name"))).select(
            "proposal_id", "acquirer_name", "target_name",
            quarter_index("start_year", "start_quarter").alias("first"),
            quarter_index("end_year", "end_quarter").alias("last"),
        )
    )
    names = checked_broadcast(carriers.select("airline_id", F.col("carrier_name").alias("carrier")))
    sums = (
        paid(survey).join(names, "airline_id")
        .groupBy("carrier", *AIRPORT_ROUTE, quarter_index().alias("at"))
        .agg(F.sum(wide(F.col("fare_cents")) * F.col("passengers")).alias("cents"), F.sum("passengers").alias("n"))
    )
    in_period = F.col("at").between(F.col("first"), F.col("last"))
    parties = requests.withColumn("carrier", F.explode(F.array("acquirer_name", "target_name")))
    shared = (
        sums.join(parties, "carrier").where(in_period)
        .groupBy("proposal_id", "acquirer_name", "target_name", "first", "last", *AIRPORT_ROUTE)
        .agg(F.min("carrier").alias("one"), F.max("carrier").alias("other"))
        .where(F.col("one") != F.col("other")).drop("one", "other")
    )
    keys = ["proposal_id", *AIRPORT_ROUTE]
    fares = (
        sums.join(shared, list(AIRPORT_ROUTE)).where(in_period)
        .groupBy(*keys, "acquirer_name", "target_name", "carrier")
        .agg((F.sum("cents").cast("double") / F.sum("n")).alias("fare"))
    )
    is_target = F.col("carrier") == F.col("target_name")
    compared = fares.groupBy(*keys).agg(
        F.max(F.when(F.col("carrier") == F.col("acquirer_name"), F.col("fare"))).alias("acquirer_fare"),
        F.max(F.when(is_target, F.col("fare"))).alias("target_fare"),
        F.min(F.when(~is_target, F.col("fare"))).alias("lowest_other_fare"),
    )
    rise = 100 * (F.col("lowest_other_fare") - F.col("target_fare")) / F.col("target_fare")
    return compared.withColumn("rise_pct", F.greatest(rise, F.lit(0.0)))


def latest_fares(scheduled: DataFrame, survey: DataFrame) -> DataFrame:
    """Every carrier's passengers per route and quarter, with its latest fare known by then.

    A fare counts from its own quarter on, however old, so later ones never change a row. Both
    tables are reduced to one row for each quarter first; what is sorted for a carrier and route
    is no longer than the time that the tables span.
    """
    service = ["airline_id", *AIRPORT_ROUTE]
    month = F.col("month").between(1, 12)
    traffic = scheduled.where(month).select(
        *service, (F.col("year") * 4 + F.floor((F.col("month") + 2) / 3) - 1).cast("int").alias("at"), F.coalesce("passengers", F.lit(0)).alias("v")
    ).groupBy(*service, "at").agg(F.sum("v").alias("passengers"))
    fares = mean_fares(survey.where(F.col("quarter").between(1, 4)).withColumn("at", quarter_index()), [*service, "at"])
    both = traffic.join(fares, [*service, "at"], "full")
    known = F.when(F.col("mean_fare").isNotNull(), F.struct("mean_fare", "at"))
    so_far = Window.partitionBy(*service).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("fare", F.last(known, ignorenulls=True).over(so_far)).where("passengers is not null")

    def year(at: Column) -> Column:
        return F.floor(at / 4).cast("int")

    return found.select(
        year(F.col("at")).alias("year"), (F.col("at") % 4 + 1).cast("int").alias("quarter"), *service, "passengers", "fare.mean_fare",
        year(F.col("fare.at")).alias("fare_year"), (F.col("fare.at") % 4 + 1).cast("int").alias("fare_quarter"),
    )
