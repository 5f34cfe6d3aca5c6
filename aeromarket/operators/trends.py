"""Change over time: growth, rolling volume, route entry and exit, and a forecast.

Series are keyed by route or by (carrier, route), so each window partition holds
one key's few dozen periods; no period-wide window gathers a year into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromarket.functions.periods import quarter_index

AIRPORT_ROUTE = ("origin_airport_id", "dest_airport_id")


def route_passenger_growth(lines: DataFrame) -> DataFrame:
    """Per (year, route): passengers and the change from the same route's previous year."""
    agg = lines.groupBy("year", *AIRPORT_ROUTE).agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers")
    )
    w = Window.partitionBy(*AIRPORT_ROUTE).orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("passengers").over(w))
    out = agg.withColumn("prev_passengers", prev).withColumn(
        "change", F.col("passengers") - F.col("prev_passengers")
    )
    return out.withColumn(
        "growth_pct",
        F.when(F.col("prev_passengers") != 0, F.col("change").cast("double") * 100.0 / F.col("prev_passengers")),
    )


def rolling_four_quarter_volume(lines: DataFrame) -> DataFrame:
    """Per (carrier, route, quarter): passengers and the sum over that quarter and the three before it.

    Quarters are numbered consecutively across years, so the frame is a range of
    four quarter numbers; quarters with no lines add nothing and create no row.
    """
    keys = ("airline_id", *AIRPORT_ROUTE)
    agg = (
        lines.where(F.col("quarter").isNotNull())
        .groupBy(*keys, "year", "quarter")
        .agg(F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers"))
        .withColumn("q", quarter_index())
    )
    w = Window.partitionBy(*keys).orderBy("q").rangeBetween(-3, 0)
    return agg.withColumn("trailing_4q", F.sum("passengers").over(w).cast("bigint")).drop("q")


def route_entry_exit(lines: DataFrame, first_year: int = 2016, last_year: int = 2023) -> DataFrame:
    """Routes each carrier entered or left between consecutive years from ``first_year`` to ``last_year``.

    An entry in year y is a year served after a year not served; an exit in year y
    is a year y - 1 served followed by y not served. Both come from the previous and
    next served year of the same (carrier, route), so no join of years is needed.
    """
    keys = ("airline_id", *AIRPORT_ROUTE)
    served = lines.groupBy(*keys, "year").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers")
    )
    w = Window.partitionBy(*keys).orderBy("year")
    y = F.col("year")
    marked = served.withColumn("prev_year", F.lag("year").over(w)).withColumn(
        "next_year", F.lead("year").over(w)
    )
    entry = marked.where(
        F.coalesce(F.col("prev_year") != y - 1, F.lit(True)) & y.between(first_year, last_year)
    ).select("year", *keys, F.lit("entry").alias("event"), "passengers")
    exit_ = marked.where(
        F.coalesce(F.col("next_year") != y + 1, F.lit(True)) & (y + 1).between(first_year, last_year)
    ).select((y + 1).cast("int").alias("year"), *keys, F.lit("exit").alias("event"), "passengers")
    return entry.unionByName(exit_).select("year", "airline_id", *AIRPORT_ROUTE, "event", "passengers")


def route_volume_forecast(lines: DataFrame, history: int = 8) -> DataFrame:
    """Forecast each (carrier, route)'s passengers for the quarter after the table's last quarter.

    The forecast is seasonal: the same quarter one year earlier, scaled by the
    growth of the last four quarters over the four before them. A series without
    lines in each of those four falls back to the mean of its last four quarters.
    Other quarters without lines count as 0, and a series without any line in the
    last ``history`` quarters has no row. The last quarter is one scalar found by a first
    aggregate; the model then reads the last ``history`` quarters of every series.
    """
    keys = ("airline_id", *AIRPORT_ROUTE)
    q = lines.where(F.col("quarter").isNotNull()).withColumn("q", quarter_index())
    last_q = q.agg(F.max("q")).first()[0]
    if last_q is None:
        last_q = 0
    recent = q.where(F.col("q") > last_q - history).withColumn("last_q", F.lit(last_q))
    per = recent.groupBy(*keys, "q", "last_q").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).alias("p")
    )
    age = F.col("last_q") - F.col("q")  # 0 for the last quarter
    agg = per.groupBy(*keys, "last_q").agg(
        F.sum(F.when(age < 4, F.col("p")).otherwise(0)).alias("last_4q"),
        F.sum(F.when(age >= 4, F.col("p")).otherwise(0)).alias("prior_4q"),
        F.sum(F.when(age == 3, F.col("p")).otherwise(0)).alias("same_quarter_last_year"),
        F.count(F.when(age >= 4, 1)).alias("prior_quarters"),
    )
    growth = F.col("last_4q").cast("double") / F.col("prior_4q")
    forecast = F.when(
        (F.col("prior_quarters") == 4) & (F.col("prior_4q") > 0), F.col("same_quarter_last_year") * growth
    ).otherwise(F.col("last_4q").cast("double") / 4.0)
    target = F.col("last_q") + 1
    return agg.select(
        *keys,
        F.floor(target / 4).cast("int").alias("year"),
        (target % 4 + 1).cast("int").alias("quarter"),
        F.round(forecast).cast("bigint").alias("forecast_passengers"),
        F.col("last_4q").cast("bigint").alias("last_4q"),
        F.col("prior_4q").cast("bigint").alias("prior_4q"),
    )
