"""Market measures kept current while lines stream in.

Every monitor reads market lines as a stream in any order, late lines included:
a line reporting a quarter three years back still updates that quarter. None
uses a watermark, because a watermark would drop exactly those late lines; the
state each monitor keeps is bounded by its key space instead (carriers x
quarters, routes x quarters, batches, load months), which does not grow with
the number of lines.

Each monitor is a function ``(stream, state_dir) -> final table``: it runs the
stream until it has caught up with its source, keeps offsets and state in
``state_dir/checkpoint`` and its output in a ``KeyedSink`` below ``state_dir``,
and returns the current output table. Called again, it resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeromarket.functions.exact import hhi_rounded, wide
from aeromarket.operators import merger
from aeromarket.operators.joins import checked_broadcast, null_safe_on
from aeromarket.streaming.sink import KeyedSink, run_until_caught_up

SCHEDULED = "F"


def _scheduled(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("class") == SCHEDULED) & F.col("quarter").isNotNull())


# Carrier totals ----------------------------------------------------------------------

CARRIER_TOTALS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("airline_id", T.LongType()),
    T.StructField("passengers", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("last_loaded_at", T.TimestampNTZType()),
])


def carrier_totals(stream: DataFrame, state_dir: str) -> DataFrame:
    """Scheduled passengers, lines and latest load time per (year, quarter, airline_id)."""
    sink = KeyedSink(stream.sparkSession, f"{state_dir}/carrier_totals", ["year", "quarter", "airline_id"], CARRIER_TOTALS)
    totals = _scheduled(stream).groupBy("year", "quarter", "airline_id").agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers"),
        F.count(F.lit(1)).alias("lines"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    run_until_caught_up(totals, sink.write, f"{state_dir}/checkpoint")
    return sink.table()


# Route volume -------------------------------------------------------------------------

ROUTE_VOLUME_KEY = ["year", "quarter", "origin_airport_id", "dest_airport_id", "airline_id", "class"]
ROUTE_VOLUME_STATE = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("origin_airport_id", T.LongType()),
    T.StructField("dest_airport_id", T.LongType()),
    T.StructField("airline_id", T.LongType()),
    T.StructField("class", T.StringType()),
    T.StructField("passengers", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("last", T.StructType([
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ])),
])

def _fold_route_volume(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ROUTE_VOLUME_KEY).agg(
        F.sum("passengers").cast("bigint").alias("passengers"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.max("last").alias("last"),
    )


def route_volume(stream: DataFrame, state_dir: str) -> DataFrame:
    """Per (year, quarter, airport-id route, carrier, class): passengers, lines and latest batch.

    The streaming twin of the batch-by-batch refresh: each micro-batch upserts only
    the keys its lines touch. Every streamed line counts, in
    whichever of the table's files it stands; the checkpoint reads each file once.
    Lines that are delivered a second time in a new file therefore count again. A
    micro-batch reads the table as it stood before it, so a replay after a failure
    merges the same rows into the same table. The latest batch of a key is the one
    loaded last, ties broken by batch id.
    """
    volume = KeyedSink(stream.sparkSession, f"{state_dir}/route_volume", ROUTE_VOLUME_KEY, ROUTE_VOLUME_STATE)

    def on_batch(rows: DataFrame, epoch: int) -> None:
        # One row per key the lines touch, read twice: to find the keys' current rows and to merge.
        delta = rows.groupBy(*ROUTE_VOLUME_KEY).agg(
            F.sum("passengers").cast("bigint").alias("passengers"),
            F.count(F.lit(1)).alias("lines"),
            F.max(F.struct("loaded_at", "batch_id")).alias("last"),
        ).persist()
        before = volume.table(before=epoch)
        keys = delta.select(*ROUTE_VOLUME_KEY)
        current = before.join(keys, null_safe_on(before, keys, ROUTE_VOLUME_KEY), "left_semi")
        volume.write(_fold_route_volume(current.unionByName(delta)), epoch)
        delta.unpersist()

    run_until_caught_up(stream, on_batch, f"{state_dir}/checkpoint", output_mode="append")
    table = volume.table()
    return table.select(
        *ROUTE_VOLUME_KEY, "passengers", "lines", F.col("last").getField("batch_id").alias("last_batch_id")
    )


# Route HHI ----------------------------------------------------------------------------
#
# HHI needs every carrier's volume on a route, and a streaming query allows one
# stateful aggregation. The stream therefore keeps only the built-in aggregate
# per (route, carrier) in the state store; each micro-batch stores the carriers'
# new volumes in a keyed sink and then recomputes the routes it touched from all
# of their carriers' current volumes, read back from that sink. Untouched routes
# are never read again, and no row passes through Python.

ROUTE_HHI = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("origin_airport_id", T.LongType()),
    T.StructField("dest_airport_id", T.LongType()),
    T.StructField("total_passengers", T.LongType()),
    T.StructField("hhi", T.LongType()),
])
ROUTE_QUARTER = ["year", "quarter", "origin_airport_id", "dest_airport_id"]
ROUTE_CARRIER_VOLUMES = T.StructType([
    *[f for f in ROUTE_HHI.fields if f.name in ROUTE_QUARTER],
    T.StructField("airline_id", T.LongType()),
    T.StructField("passengers", T.LongType()),
])


def _carrier_volumes(lines: DataFrame, keys: list[str], firm: str) -> DataFrame:
    """Streaming aggregate: per (keys, firm) the sum of passengers, NULL while all lines are NULL."""
    return lines.groupBy(*keys, firm).agg(F.sum("passengers").cast("bigint").alias("passengers"))


def _touched(current: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The current rows of the routes this micro-batch changed."""
    return current.join(rows.select(*keys).distinct(), keys, "left_semi")


def hhi_of_routes(volumes: DataFrame, keys: list[str]) -> DataFrame:
    """Per route of ``volumes`` (one row per carrier): total passengers and rounded HHI."""
    v = F.col("passengers")
    return volumes.groupBy(*keys).agg(
        F.sum(v).alias("total_passengers"),
        F.sum(wide(v) * wide(v)).alias("sum_squares"),
    ).select(*keys, "total_passengers", hhi_rounded(F.col("sum_squares"), F.col("total_passengers")).alias("hhi"))


def route_hhi(stream: DataFrame, state_dir: str) -> DataFrame:
    """Per (year, quarter, directed airport pair): scheduled passengers and rounded HHI of carriers."""
    spark = stream.sparkSession
    keys = ROUTE_QUARTER
    carriers = KeyedSink(spark, f"{state_dir}/carrier_volumes", [*keys, "airline_id"], ROUTE_CARRIER_VOLUMES)
    routes = KeyedSink(spark, f"{state_dir}/route_hhi", keys, ROUTE_HHI)

    def on_batch(rows: DataFrame, epoch: int) -> None:
        rows = rows.persist()  # read twice: once to store, once for the touched routes
        carriers.write(rows, epoch)
        routes.write(hhi_of_routes(_touched(carriers.table(), rows, keys), keys), epoch)
        rows.unpersist()

    volumes = _carrier_volumes(_scheduled(stream), keys, "airline_id")
    run_until_caught_up(volumes, on_batch, f"{state_dir}/checkpoint")
    return routes.table()


# Merger screen -------------------------------------------------------------------------

SCREEN_ROUTES = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("shared", T.BooleanType()),
    T.StructField("total", T.LongType()),
    T.StructField("pre_hhi", T.LongType()),
    T.StructField("post_hhi", T.LongType()),
    T.StructField("delta_hhi", T.LongType()),
])
SCREEN_CARRIER_VOLUMES = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("firm", T.StringType()),
    T.StructField("passengers", T.LongType()),
])


def merger_screen(
    stream: DataFrame,
    state_dir: str,
    acquirer: str,
    target: str,
    start: tuple[int, int],
    end: tuple[int, int],
    service_class: str = SCHEDULED,
    level: int = merger.HHI_LEVEL,
    delta: int = merger.DELTA_LEVEL,
) -> DataFrame:
    """The merger screen's summary row, kept current per route as lines arrive.

    The state store holds each carrier's in-scope volume per directed route, so a
    late line revises its route; each micro-batch recomputes the HHIs of the routes
    it touched, then the screen row over the current route table, written to the
    ``screen`` sink.
    """
    from aeromarket.functions.periods import in_period

    spark = stream.sparkSession
    keys = ["origin", "dest"]
    carriers = KeyedSink(spark, f"{state_dir}/carrier_volumes", [*keys, "firm"], SCREEN_CARRIER_VOLUMES)
    routes_sink = KeyedSink(spark, f"{state_dir}/routes", keys, SCREEN_ROUTES)
    screen_schema = T.StructType([T.StructField("one", T.IntegerType())] + [
        T.StructField(n, t) for n, t in (
            ("total_overlapping_markets", T.LongType()), ("avg_pre_merger_hhi", T.DoubleType()),
            ("avg_post_merger_hhi", T.DoubleType()), ("avg_delta_hhi", T.DoubleType()),
            ("presumptively_illegal", T.LongType()), ("pct_presumptively_illegal", T.DoubleType()),
        )
    ])
    screen_sink = KeyedSink(spark, f"{state_dir}/screen", ["one"], screen_schema)

    def screen_now() -> DataFrame:
        shared = routes_sink.table().where(F.col("shared"))
        return merger.merger_screen(shared, level, delta)

    def on_batch(rows: DataFrame, epoch: int) -> None:
        rows = rows.persist()  # read twice: once to store, once for the touched routes
        carriers.write(rows, epoch)
        sums = merger.party_sums(
            _touched(carriers.table(), rows, keys), acquirer, target, keys, firm="firm", volume="passengers"
        )
        changed = merger.with_merger_hhi(sums, F.lit(acquirer == target)).select(
            *keys, (F.col("has_a") & F.col("has_b")).alias("shared"), "total", "pre_hhi", "post_hhi", "delta_hhi"
        )
        routes_sink.write(changed, epoch)
        screen_sink.write(screen_now().withColumn("one", F.lit(1)), epoch)
        rows.unpersist()

    lines = stream.where(
        in_period(start, end)
        & (F.col("class") == service_class)
        & F.col("origin").isNotNull()
        & F.col("dest").isNotNull()
    ).select("origin", "dest", F.col("unique_carrier_name").alias("firm"), "passengers")
    run_until_caught_up(_carrier_volumes(lines, keys, "firm"), on_batch, f"{state_dir}/checkpoint")
    return screen_now()


# Batch monitor ------------------------------------------------------------------------

BATCH_LINES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("declared_passengers", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("passengers", T.LongType()),
])


def batch_monitor(stream: DataFrame, batches: DataFrame, state_dir: str) -> DataFrame:
    """Per delivered batch with lines: lines and passengers loaded, checked against its declaration."""
    sink = KeyedSink(stream.sparkSession, f"{state_dir}/batches", ["batch_id"], BATCH_LINES)
    declared = checked_broadcast(batches.select("batch_id", "declared_rows", "declared_passengers"))
    counted = (
        stream.select("batch_id", "passengers")
        .join(declared, "batch_id")
        .groupBy("batch_id", "declared_rows", "declared_passengers")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers"),
        )
    )
    run_until_caught_up(counted, sink.write, f"{state_dir}/checkpoint")
    return sink.table().select(
        "batch_id",
        "lines",
        "passengers",
        F.coalesce(F.col("declared_rows") == F.col("lines"), F.lit(False)).alias("rows_ok"),
        F.coalesce(F.col("declared_passengers") == F.col("passengers"), F.lit(False)).alias("passengers_ok"),
    )


# Load months ---------------------------------------------------------------------------

LOAD_MONTH_BATCHES = T.StructType([
    T.StructField("load_month", T.DateType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("passengers", T.LongType()),
    T.StructField("late_lines", T.LongType()),
])
LOAD_MONTHS = T.StructType([
    T.StructField("load_month", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("passengers", T.LongType()),
    T.StructField("batches", T.LongType()),
    T.StructField("late_lines", T.LongType()),
])


def _month_totals(per_batch: DataFrame) -> DataFrame:
    return per_batch.groupBy("load_month").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers"),
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.sum("late_lines").cast("bigint").alias("late_lines"),
    )


def load_month_totals(stream: DataFrame, state_dir: str, late_months: int = 12) -> DataFrame:
    """Per calendar month of load time: lines, passengers, batches and late lines.

    The stream is counted per (load month, batch), which keeps the distinct batch
    count exact without a distinct aggregate on a stream. A line is late when its
    traffic month lies ``late_months`` or more before its load month. After each
    micro-batch, months before the newest load month seen are closed, and those whose
    totals the ``closed`` sink doesn't hold yet are written to it.
    """
    spark = stream.sparkSession
    batches_sink = KeyedSink(spark, f"{state_dir}/month_batches", ["load_month", "batch_id"], LOAD_MONTH_BATCHES)
    closed_sink = KeyedSink(spark, f"{state_dir}/closed", ["load_month"], LOAD_MONTHS)
    load_month = F.to_date(F.date_trunc("month", F.col("loaded_at")))
    gap = (F.year(load_month) * 12 + F.month(load_month)) - (F.col("year") * 12 + F.col("month"))
    counted = (
        stream.select(
            load_month.alias("load_month"),
            "batch_id",
            "passengers",
            F.coalesce(gap >= late_months, F.lit(False)).alias("late"),
        )
        .groupBy("load_month", "batch_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("passengers").cast("bigint").alias("passengers"),
            F.count_if("late").alias("late_lines"),
        )
    )

    def on_batch(rows: DataFrame, epoch: int) -> None:
        batches_sink.write(rows, epoch)
        months = _month_totals(batches_sink.table())
        newest = months.agg(F.max("load_month")).first()[0]
        closed = months.where(F.col("load_month") < F.lit(newest))
        closed_sink.write(closed.subtract(closed_sink.table(before=epoch)), epoch)

    run_until_caught_up(counted, on_batch, f"{state_dir}/checkpoint")
    closed_sink.table().createOrReplaceTempView("closed_load_months")
    return _month_totals(batches_sink.table())
