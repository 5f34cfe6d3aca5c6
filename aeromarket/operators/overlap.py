"""Which carriers fly which routes, and where they meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromarket.operators.concentration import NAME, ROUTE

AIRPORT_ROUTE = ("origin_airport_id", "dest_airport_id")


def carrier_routes(scoped: DataFrame, carrier: str, firm: str = NAME) -> DataFrame:
    """Distinct (origin, dest) of one carrier's lines, whatever their passengers.

    NULL codes are kept as values of their own; ``airline`` is the matched name.
    """
    return (
        scoped.where(F.col(firm) == F.lit(carrier))
        .select(*ROUTE)
        .distinct()
        .withColumn("airline", F.lit(carrier))
    )


def route_overlap(scoped: DataFrame, a: str, b: str, firm: str = NAME) -> DataFrame:
    """Routes (both codes non-NULL) on which both carriers have a line.

    One aggregate over both parties' lines replaces a join of two distinct route
    sets: one shuffle instead of three.
    """
    name = F.col(firm)
    lines = scoped.where(
        name.isin(a, b) & F.col("origin").isNotNull() & F.col("dest").isNotNull()
    )
    flags = lines.groupBy(*ROUTE).agg(
        F.bool_or(name == a).alias("has_a"), F.bool_or(name == b).alias("has_b")
    )
    return flags.where(F.col("has_a") & F.col("has_b")).select(
        *ROUTE, F.lit(a).alias("airline_a"), F.lit(b).alias("airline_b")
    )


def overlap_count(overlap: DataFrame) -> DataFrame:
    """One row: the number of shared routes (0 if none)."""
    return overlap.agg(F.count(F.lit(1)).alias("head_to_head_markets"))


def served_routes(lines: DataFrame, group: tuple[str, ...] = ("year",)) -> DataFrame:
    """Distinct (group, airline_id, origin_airport_id, dest_airport_id) with a line."""
    return lines.where(F.col("airline_id").isNotNull()).select(
        *group, "airline_id", *AIRPORT_ROUTE
    ).distinct()


def pairwise_route_overlap(lines: DataFrame) -> DataFrame:
    """Per year, shared routes of every pair of carriers (by airline_id) that share one.

    Pairs are formed only among the carriers of one route, after routes are reduced
    to distinct (route, carrier): a route contributes at most one row per pair of
    its carriers, however many lines it has.
    """
    served = served_routes(lines)
    counts = served.groupBy("year", "airline_id").agg(F.count(F.lit(1)).alias("routes"))
    a = served.select("year", *AIRPORT_ROUTE, F.col("airline_id").alias("airline_a"))
    b = served.select("year", *AIRPORT_ROUTE, F.col("airline_id").alias("airline_b"))
    pairs = a.join(b, ["year", *AIRPORT_ROUTE]).where(F.col("airline_a") < F.col("airline_b"))
    shared = pairs.groupBy("year", "airline_a", "airline_b").agg(
        F.count(F.lit(1)).alias("shared_routes")
    )
    ca = counts.select("year", F.col("airline_id").alias("airline_a"), F.col("routes").alias("routes_a"))
    cb = counts.select("year", F.col("airline_id").alias("airline_b"), F.col("routes").alias("routes_b"))
    return shared.join(ca, ["year", "airline_a"]).join(cb, ["year", "airline_b"]).select(
        "year", "airline_a", "airline_b", "shared_routes", "routes_a", "routes_b"
    )


def carrier_route_footprint(lines: DataFrame) -> DataFrame:
    """Per (year, airline_id): routes, airports, passengers and routes contested by another carrier."""
    per_route = lines.groupBy("year", "airline_id", *AIRPORT_ROUTE).agg(
        F.sum("passengers").alias("p")
    )
    carriers_on_route = per_route.groupBy("year", *AIRPORT_ROUTE).agg(
        F.count(F.lit(1)).alias("n_carriers")
    )
    marked = per_route.join(carriers_on_route, ["year", *AIRPORT_ROUTE])
    routes = marked.groupBy("year", "airline_id").agg(
        F.count(F.lit(1)).alias("routes"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("passengers"),
        F.count_if(F.col("n_carriers") > 1).alias("contested_routes"),
    )
    ends = per_route.select(
        "year", "airline_id",
        F.explode(F.array("origin_airport_id", "dest_airport_id")).alias("airport_id"),
    )
    airports = ends.distinct().groupBy("year", "airline_id").agg(F.count(F.lit(1)).alias("airports"))
    return routes.join(airports, ["year", "airline_id"]).select(
        "year", "airline_id", "routes", "airports", "passengers", "contested_routes"
    )


def monopoly_routes(scoped: DataFrame) -> DataFrame:
    """Routes (both codes non-NULL) with exactly one non-NULL carrier name, and its passengers."""
    lines = scoped.where(
        F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col(NAME).isNotNull()
    )
    vol = lines.groupBy(*ROUTE, F.col(NAME).alias("airline")).agg(F.sum("passengers").alias("p"))
    per_route = vol.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("airline").alias("airline"),
        F.max("p").alias("passengers"),
    )
    return per_route.where(F.col("n") == 1).select(*ROUTE, "airline", "passengers")


def airport_pairs(lines: DataFrame) -> DataFrame:
    """Lines with ``origin`` and ``dest`` replaced by the lesser and greater code of the pair.

    Both directions of a city pair become one market. A line missing either code gets
    NULL for both, so it never forms a market with a known pair.
    """
    known = F.col("origin").isNotNull() & F.col("dest").isNotNull()
    return lines.withColumns({
        "origin": F.when(known, F.least("origin", "dest")),
        "dest": F.when(known, F.greatest("origin", "dest")),
    })


PAIR = ("airline_a", "airline_b")


def carrier_pair_overlap_trend(lines: DataFrame, quarters: DataFrame) -> DataFrame:
    """Per quarter and pair of carriers: shared directed routes, each one's passengers there, and the change.

    ``lines`` are market lines; ``quarters`` the (year, quarter) rows the report covers.
    A pair has a row in each covered quarter in which it shares a route, and in the
    covered quarter right after one in which it did (with 0 shared routes), so both
    the growth and the end of head-to-head competition show. Pairs are formed only
    among the carriers of one route, after lines are reduced to one row per (quarter,
    route, carrier).
    """
    served = lines.where(
        F.col("airline_id").isNotNull() & F.col("year").isNotNull() & F.col("quarter").isNotNull()
    ).groupBy("year", "quarter", *AIRPORT_ROUTE, "airline_id").agg(F.sum("passengers").alias("p"))
    a = served.select("year", "quarter", *AIRPORT_ROUTE, F.col("airline_id").alias("airline_a"), F.col("p").alias("pa"))
    b = served.select("year", "quarter", *AIRPORT_ROUTE, F.col("airline_id").alias("airline_b"), F.col("p").alias("pb"))
    pairs = a.join(b, ["year", "quarter", *AIRPORT_ROUTE]).where(F.col("airline_a") < F.col("airline_b"))
    index = F.col("year") * 4 + F.col("quarter") - 1
    now = pairs.groupBy(*PAIR, index.alias("q")).agg(
        F.count(F.lit(1)).alias("shared"),
        F.coalesce(F.sum("pa"), F.lit(0)).cast("bigint").alias("pa"),
        F.coalesce(F.sum("pb"), F.lit(0)).cast("bigint").alias("pb"),
    )
    # Each pair-quarter row counts for its own quarter and, as the previous count,
    # for the next one: one pass and one aggregation instead of a self-join.
    zero = F.lit(0).cast("bigint")
    spread = now.select(*PAIR, F.explode(F.array(
        F.struct(F.col("q"), F.col("shared"), F.col("pa"), F.col("pb"), zero.alias("prev")),
        F.struct((F.col("q") + 1).alias("q"), zero.alias("shared"), zero.alias("pa"), zero.alias("pb"),
                 F.col("shared").alias("prev")),
    )).alias("r")).select(*PAIR, "r.*")
    # Quarters of the table: a few rows, measured by adaptive execution once
    # aggregated rather than counted ahead with a pass of their own.
    covered = quarters.select(index.alias("q")).distinct()
    both = spread.join(covered, "q", "left_semi").groupBy(*PAIR, "q").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("shared", "pa", "pb", "prev")]
    )
    return both.select(
        F.floor(F.col("q") / 4).cast("int").alias("year"),
        (F.col("q") % 4 + 1).cast("int").alias("quarter"),
        *PAIR,
        F.col("shared").alias("shared_routes"),
        F.col("pa").alias("passengers_a"),
        F.col("pb").alias("passengers_b"),
        F.col("prev").alias("prev_shared_routes"),
        (F.col("shared") - F.col("prev")).alias("shared_routes_change"),
    )
