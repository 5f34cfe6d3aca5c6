"""Airport traffic: departures, arrivals and both ends together.

A line counts once at its origin and once at its destination; a line from an
airport to itself counts twice there. Ends are produced from one scan with an
inline array of two structs, then aggregated with map-side combining, so the
busiest hub is reduced within each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromarket.operators.joins import checked_broadcast
from aeromarket.operators.ranking import rank_within

SIDES = {
    "origin": ("origin_airport_id", "origin", "origin_city_name"),
    "dest": ("dest_airport_id", "dest", "dest_city_name"),
}


def airport_volume(fact: DataFrame, side: str = "origin") -> DataFrame:
    """Passengers per airport of one side and carrier, labels as stored, ordered by airport and airline.

    Output for ``side="origin"``: origin_airport_id, origin_airport_code,
    origin_city_name, airline_id, unique_carrier_name, total_departing_passengers;
    for ``side="dest"`` the destination_* columns and total_arriving_passengers.
    """
    aid, code, city = SIDES[side]
    if side == "origin":
        names = ("origin_airport_id", "origin_airport_code", "origin_city_name")
        total = "total_departing_passengers"
    else:
        names = ("destination_airport_id", "destination_airport_code", "destination_city_name")
        total = "total_arriving_passengers"
    agg = fact.groupBy(
        F.col(aid).alias(names[0]),
        F.col(code).alias(names[1]),
        F.col(city).alias(names[2]),
        "airline_id",
        "unique_carrier_name",
    ).agg(F.sum("passengers").alias(total))
    return agg


def line_ends(fact: DataFrame, keep: tuple[str, ...] = ("year", "airline_id")) -> DataFrame:
    """Both ends of every line: keep columns, airport_id, airport_code, city_name, is_origin, passengers."""
    ends = F.array(
        F.struct(
            F.col("origin_airport_id").alias("airport_id"),
            F.col("origin").alias("airport_code"),
            F.col("origin_city_name").alias("city_name"),
            F.lit(True).alias("is_origin"),
        ),
        F.struct(
            F.col("dest_airport_id").alias("airport_id"),
            F.col("dest").alias("airport_code"),
            F.col("dest_city_name").alias("city_name"),
            F.lit(False).alias("is_origin"),
        ),
    )
    return fact.select(*keep, "passengers", F.inline(ends))


def airport_throughput(fact: DataFrame, year: int, airport_code: str | None = None) -> DataFrame:
    """Departing plus arriving passengers per airport label and carrier in one year, largest first.

    Departures and arrivals are aggregated separately and stacked, so the airport
    filter is pushed into both scans; the stacked subtotals are summed again.
    """
    lines = fact.where(F.col("year") == year)
    parts = []
    for aid, code, city in SIDES.values():
        side = lines
        if airport_code is not None:
            side = side.where(F.col(code) == airport_code)
        parts.append(
            side.groupBy(
                F.col(aid).alias("airport_id"),
                F.col(code).alias("airport_code"),
                F.col(city).alias("city_name"),
                "airline_id",
                F.col("unique_carrier_name").alias("carrier_name"),
            ).agg(F.sum("passengers").alias("total_passengers"))
        )
    stacked = parts[0].unionByName(parts[1])
    keys = ["airport_id", "airport_code", "city_name", "airline_id", "carrier_name"]
    return stacked.groupBy(*keys).agg(F.sum("total_passengers").alias("total_passengers")).orderBy(
        F.desc("total_passengers")
    )


def airport_throughput_all(fact: DataFrame) -> DataFrame:
    """Per (year, airport_id, airline_id): departing, arriving and total passengers (0 when none)."""
    ends = line_ends(fact)
    agg = ends.groupBy("year", "airport_id", "airline_id").agg(
        F.coalesce(F.sum(F.when(F.col("is_origin"), F.col("passengers"))), F.lit(0)).alias("departing"),
        F.coalesce(F.sum(F.when(~F.col("is_origin"), F.col("passengers"))), F.lit(0)).alias("arriving"),
    )
    return agg.withColumn("total", F.col("departing") + F.col("arriving"))


def airport_ranking(fact: DataFrame) -> DataFrame:
    """Airports ranked by passengers over both ends in each year, with their number of carriers."""
    ends = line_ends(fact)
    per_carrier = ends.groupBy("year", "airport_id", "airline_id").agg(F.sum("passengers").alias("p"))
    per_airport = per_carrier.groupBy("year", "airport_id").agg(
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("passengers"),
        F.count("airline_id").alias("carriers"),
    )
    return rank_within(per_airport, ["year"], "passengers", "rank")


def carrier_top_airports(fact: DataFrame, n: int = 10) -> DataFrame:
    """Per carrier and year, its ``n`` busiest airports over both ends, with rank.

    The cut at ``n`` is taken by passengers then airport_id; the filter on
    row_number lets Spark keep only the top rows per group in each task before the
    shuffle, so a carrier with many airports never sends all of them to one task.
    """
    ends = line_ends(fact)
    per = ends.groupBy("year", "airline_id", "airport_id").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers")
    )
    cut = Window.partitionBy("year", "airline_id").orderBy(F.desc("passengers"), F.asc("airport_id"))
    top = per.withColumn("pos", F.row_number().over(cut)).where(F.col("pos") <= n).drop("pos")
    rank = Window.partitionBy("year", "airline_id").orderBy(F.desc("passengers"))
    return top.withColumn("rank", F.rank().over(rank))


def hub_share_by_carrier(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Per (year, airline_id): passengers, those on lines touching a hub, and the hub percentage."""
    hubs = checked_broadcast(
        airports.where(F.col("is_hub")).select(F.col("airport_id").alias("hub_id")).distinct()
    )
    o = hubs.select(F.col("hub_id").alias("o_hub"))
    d = hubs.select(F.col("hub_id").alias("d_hub"))
    marked = fact.join(o, fact.origin_airport_id == o.o_hub, "left").join(
        d, fact.dest_airport_id == d.d_hub, "left"
    )
    touches = F.col("o_hub").isNotNull() | F.col("d_hub").isNotNull()
    agg = marked.groupBy("year", "airline_id").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers"),
        F.coalesce(F.sum(F.when(touches, F.col("passengers"))), F.lit(0)).cast("bigint").alias("hub_passengers"),
    )
    return agg.withColumn(
        "hub_pct",
        F.when(F.col("passengers") != 0, F.col("hub_passengers").cast("double") * 100.0 / F.col("passengers")),
    )


def airport_carrier_concentration(lines: DataFrame) -> DataFrame:
    """Per (year, origin airport): departing passengers, HHI of carriers' shares, and the top carrier."""
    per = lines.groupBy("year", "origin_airport_id", "airline_id").agg(F.sum("passengers").alias("v"))
    agg = per.groupBy("year", "origin_airport_id").agg(
        F.sum("v").alias("departing"),
        F.sum(F.col("v").cast("decimal(38,0)") * F.col("v").cast("decimal(38,0)")).alias("ss"),
        F.max_by("airline_id", F.struct(F.col("v"), -F.col("airline_id"))).alias("top"),
    )
    t = F.col("departing")
    return agg.select(
        "year",
        "origin_airport_id",
        "departing",
        F.when(t != 0, F.col("ss").cast("double") * 10000.0 / (t.cast("double") * t.cast("double"))).alias("hhi"),
        F.when(t != 0, F.col("top")).alias("top_airline"),
    )


def bidirectional_route_totals(lines: DataFrame) -> DataFrame:
    """Per year and unordered airport pair: passengers each way and in total (0 when none)."""
    o, d = F.col("origin_airport_id"), F.col("dest_airport_id")
    p = F.col("passengers")
    agg = lines.groupBy("year", F.least(o, d).alias("airport_lo"), F.greatest(o, d).alias("airport_hi")).agg(
        F.coalesce(F.sum(F.when(o <= d, p)), F.lit(0)).alias("lo_to_hi"),
        F.coalesce(F.sum(F.when(o > d, p)), F.lit(0)).alias("hi_to_lo"),
    )
    return agg.withColumn("total", F.col("lo_to_hi") + F.col("hi_to_lo"))


def distance_band_traffic(lines: DataFrame, width: int = 500) -> DataFrame:
    """Passengers, passenger-miles and routes per year and ``width``-mile distance band."""
    band = (F.floor(F.col("distance") / width) * width).cast("int")
    pm = F.when(F.col("passengers").isNotNull() & F.col("distance").isNotNull(),
                F.col("passengers") * F.col("distance"))
    return lines.groupBy("year", band.alias("band")).agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers"),
        F.coalesce(F.sum(pm), F.lit(0)).cast("bigint").alias("passenger_miles"),
        F.count_distinct("origin_airport_id", "dest_airport_id").alias("routes"),
    )


def route_monthly_seasonality(lines: DataFrame) -> DataFrame:
    """Each route's passengers by calendar month over all years, and each month's share of the route."""
    valid = lines.where(F.col("month").between(1, 12))
    per = valid.groupBy("origin_airport_id", "dest_airport_id", "month").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers")
    )
    total = F.sum("passengers").over(Window.partitionBy("origin_airport_id", "dest_airport_id"))
    return per.withColumn("share", F.when(total != 0, F.col("passengers").cast("double") / total))


def quarterly_passenger_totals(fact: DataFrame) -> DataFrame:
    """Per (year, quarter, class) as stored: passengers, lines, carriers and routes."""
    return fact.groupBy("year", "quarter", "class").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("airline_id").alias("carriers"),
        F.count_distinct("origin_airport_id", "dest_airport_id").alias("routes"),
    )


def class_mix_by_carrier(fact: DataFrame) -> DataFrame:
    """Per (year, airline_id, class): passengers, freight, mail, lines and the class's passenger share."""
    agg = fact.groupBy("year", "airline_id", "class").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers"),
        F.coalesce(F.sum("freight"), F.lit(0)).cast("bigint").alias("freight"),
        F.coalesce(F.sum("mail"), F.lit(0)).cast("bigint").alias("mail"),
        F.count(F.lit(1)).alias("lines"),
    )
    total = F.sum("passengers").over(Window.partitionBy("year", "airline_id"))
    return agg.withColumn(
        "passenger_pct", F.when(total != 0, F.col("passengers").cast("double") * 100.0 / total)
    )


def traffic_subtotals(lines: DataFrame) -> DataFrame:
    """Lines, passengers, freight and mail by year, carrier and class, with all subtotals and the grand total.

    A key that a row sums over is NULL there and its flag is true; a class that is NULL in the
    lines is a value of its own, with a false flag. Lines are reduced to one row for each
    combination of keys before these are summed in all eight ways, so only few rows multiply.
    """
    keys = {"all_years": "year", "all_carriers": "airline_id", "all_classes": "class"}
    sums = ("passengers", "freight", "mail")
    single = lines.groupBy(*keys.values()).agg(F.count(F.lit(1)).alias("lines"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    # The grand total of an empty table has no line, and so no row.
    return single.cube(*keys.values()).agg(
        *[(F.grouping(key) == 1).alias(flag) for flag, key in keys.items()], *[F.sum(c).alias(c) for c in ("lines", *sums)]
    ).where("lines > 0").select(*keys, *keys.values(), "lines", *sums)
