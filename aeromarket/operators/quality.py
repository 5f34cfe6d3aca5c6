"""Data-quality reports on the market table.

Carriers report their own lines, so names, codes and labels drift: a carrier
writes its name in capitals or with a trailing space, a code passes to another
airline, files arrive late, twice or with a restated figure. These reports find
such lines. Each one reduces the fact table with a map-side-combining aggregate
before it meets a lookup, so the join sees one row per key, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromarket.functions.identity import row_identity
from aeromarket.functions.text import loose_key
from aeromarket.operators.joins import checked_broadcast
from aeromarket.sources.schemas import DOMESTIC_MARKET


def carrier_name_variants(fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Every (airline_id, name as stored) with its lines, years and whether it matches the lookup."""
    names = fact.groupBy("airline_id", "unique_carrier_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    lookup = checked_broadcast(carriers.select("airline_id", "carrier_name"))
    j = names.join(lookup, "airline_id", "left")
    name, canon = F.col("unique_carrier_name"), F.col("carrier_name")
    return j.select(
        "airline_id",
        "unique_carrier_name",
        "rows",
        "first_year",
        "last_year",
        F.coalesce(name == canon, F.lit(False)).alias("exact_match"),
        F.coalesce(loose_key(name) == loose_key(canon), F.lit(False)).alias("loose_match"),
    )


def airport_labels(fact: DataFrame) -> DataFrame:
    """(airport_id, code, city_name, uses): every label of every line end, with its use count."""
    ends = F.array(
        F.struct(
            F.col("origin_airport_id").alias("airport_id"),
            F.col("origin").alias("code"),
            F.col("origin_city_name").alias("city_name"),
        ),
        F.struct(
            F.col("dest_airport_id").alias("airport_id"),
            F.col("dest").alias("code"),
            F.col("dest_city_name").alias("city_name"),
        ),
    )
    return (
        fact.select(F.inline(ends))
        .groupBy("airport_id", "code", "city_name")
        .agg(F.count(F.lit(1)).alias("uses"))
    )


def airport_label_conflicts(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport ids reported under more than one (code, city_name), each label with its use and lookup match."""
    labels = airport_labels(fact)
    n = F.count(F.lit(1)).over(Window.partitionBy("airport_id"))
    conflicting = labels.withColumn("n", n).where(F.col("n") > 1).drop("n")
    lookup = airports.select(
        "airport_id", F.col("code").alias("l_code"), F.col("city_name").alias("l_city")
    )
    j = conflicting.join(lookup, "airport_id", "left")
    match = (F.col("code") == F.col("l_code")) & (F.col("city_name") == F.col("l_city"))
    return j.select("airport_id", "code", "city_name", "uses", F.coalesce(match, F.lit(False)).alias("in_lookup"))


def carrier_code_reuse(fact: DataFrame) -> DataFrame:
    """Codes used by more than one airline id, with each id's years, lines, names and overlap.

    Two ids overlap when their year ranges under the code intersect. Sorting a
    code's ranges by first year, a range meets an earlier one exactly when the
    largest last year before it reaches its first year, and a later one exactly when
    the smallest first year after it lies within it.
    """
    per = fact.groupBy("unique_carrier", "airline_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unique_carrier_name").alias("names"),
    )
    ids = F.count(F.lit(1)).over(Window.partitionBy("unique_carrier"))
    reused = per.withColumn("ids", ids).where(F.col("ids") > 1).drop("ids")
    order = Window.partitionBy("unique_carrier").orderBy("first_year", "airline_id")
    before = F.max("last_year").over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min("first_year").over(order.rowsBetween(1, Window.unboundedFollowing))
    overlapping = F.coalesce(before >= F.col("first_year"), F.lit(False)) | F.coalesce(
        after <= F.col("last_year"), F.lit(False)
    )
    return reused.withColumn("overlapping", overlapping).select(
        "unique_carrier", "airline_id", "first_year", "last_year", "rows", "names", "overlapping"
    )


def reference_check(
    fact: DataFrame, carriers: DataFrame, airports: DataFrame, batches: DataFrame
) -> DataFrame:
    """Lines whose carrier, airports or batch are unknown, or whose year lies outside the carrier's years.

    One row per (check, offending id as text) with the number of failing lines or
    line ends. One scan reduces the fact table to counts per id (and year, for carriers),
    which are then joined with all known ids at once.
    """
    ids = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id"), year.alias("year"))
        for kind, c, year in (
            ("airline", "airline_id", F.col("year")),
            ("airport", "origin_airport_id", F.lit(None).cast("int")),
            ("airport", "dest_airport_id", F.lit(None).cast("int")),
            ("batch", "batch_id", F.lit(None).cast("int")),
        )
    ])
    counted = fact.select(F.inline(ids)).groupBy("kind", "id", "year").agg(F.count(F.lit(1)).alias("n"))
    no_year = F.lit(None).cast("int")
    known = (
        carriers.select(F.lit("airline").alias("kind"), F.col("airline_id").alias("id"), "first_year", "last_year")
        .unionByName(airports.select(
            F.lit("airport").alias("kind"), F.col("airport_id").alias("id"),
            no_year.alias("first_year"), no_year.alias("last_year")))
        .unionByName(batches.select(
            F.lit("batch").alias("kind"), F.col("batch_id").alias("id"),
            no_year.alias("first_year"), no_year.alias("last_year")))
        .withColumn("known", F.lit(True))
    )
    inactive = (F.col("year") < F.col("first_year")) | (F.col("year") > F.col("last_year"))
    check = F.when(F.col("known").isNull(), F.concat(F.lit("unknown_"), F.col("kind"))).when(
        inactive, F.lit("inactive_carrier")
    )
    return (
        counted.join(known, ["kind", "id"], "left")
        .select(check.alias("check"), F.col("id").cast("string").alias("value"), "n")
        .where(F.col("check").isNotNull())
        .groupBy("check", "value").agg(F.sum("n").alias("failures"))
    )


def duplicate_line_report(fact: DataFrame) -> DataFrame:
    """Per batch: extra copies of lines equal in every column, and the passengers they double count.

    Equal lines are grouped by 128 bits of hash, which take a task much less memory than all
    columns. Copies are combined within each task before the shuffle, so a line repeated a
    million times moves as one row.
    """
    identity = row_identity([f.name for f in DOMESTIC_MARKET.fields])
    lines = fact.select(*identity, "batch_id", "passengers")
    groups = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    extra = F.col("k") - 1
    return groups.groupBy("batch_id").agg(
        F.sum(extra).alias("extra_lines"),
        F.coalesce(F.sum(extra * F.col("passengers")), F.lit(0)).cast("bigint").alias("extra_passengers"),
    )


def days_after_month(year: str = "year", month: str = "month", at: str = "loaded_at"):
    """Whole days from the first instant after the reported month to ``at``.

    The count is truncated toward zero, which rounds down every positive delay; the
    difference of two timestamps without zone needs no time zone. A month outside
    1 to 12 has no end, and so no delay.
    """
    first = F.when(F.col(month).between(1, 12), F.make_date(F.col(year), F.col(month), F.lit(1)))
    month_end = F.add_months(first, 1).cast("timestamp_ntz")
    return F.timestamp_diff("DAY", month_end, F.col(at)).cast("int")


def late_line_report(fact: DataFrame, max_days: int = 180) -> DataFrame:
    """Per (airline_id, year, month): lines loaded more than ``max_days`` after their month ended."""
    late = fact.withColumn("days_late", days_after_month()).where(F.col("days_late") > max_days)
    return late.groupBy("airline_id", "year", "month").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("late_passengers"),
        F.max("days_late").alias("max_days_late"),
        F.count_distinct("batch_id").alias("batches"),
    )


def batch_lines(fact: DataFrame) -> DataFrame:
    """Per batch_id: lines (repeats included) and passengers (0 when none)."""
    return fact.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("actual_rows"),
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("actual_passengers"),
    )


def batch_reconciliation(fact: DataFrame, batches: DataFrame) -> DataFrame:
    """Each delivered file's declared row count and passengers against the lines loaded with it."""
    actual = batch_lines(fact).withColumn("in_fact", F.lit(True))
    declared = batches.select("batch_id", "declared_rows", "declared_passengers").withColumn(
        "in_lookup", F.lit(True)
    )
    j = declared.join(actual, "batch_id", "full_outer")
    rows = F.coalesce(F.col("actual_rows"), F.lit(0))
    pax = F.coalesce(F.col("actual_passengers"), F.lit(0))
    mismatch = F.coalesce(F.col("declared_rows") != rows, F.lit(False)) | F.coalesce(
        F.col("declared_passengers") != pax, F.lit(False)
    )
    status = (
        F.when(F.col("in_lookup").isNull(), F.lit("missing_file"))
        .when(F.col("in_fact").isNull(), F.lit("empty"))
        .when(mismatch, F.lit("mismatch"))
        .when(F.col("declared_rows").isNull() | F.col("declared_passengers").isNull(), F.lit("undeclared"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "batch_id",
        rows.cast("bigint").alias("actual_rows"),
        pax.cast("bigint").alias("actual_passengers"),
        "declared_rows",
        "declared_passengers",
        status.alias("status"),
    )


def quarter_revisions(scheduled: DataFrame) -> DataFrame:
    """Per quarter and month of loading: the quarter's stated passengers at its end, and their change.

    A carrier's line for a route and month is stated by its latest delivery so far; a later
    delivery therefore changes the quarter by its passengers less those of the delivery
    before it. The changes are summed per load month, so no month's table is ever built.
    Lines equal in every column count once in their delivery; 128 bits of hash tell them apart.
    """
    key = ["year", "month", "airline_id", "origin_airport_id", "dest_airport_id"]
    identity = row_identity(scheduled.columns)
    deliveries = (
        scheduled.where(F.col("month").between(1, 12))
        .select(*key, "loaded_at", "batch_id", "passengers", *identity).dropDuplicates()
        .groupBy(*key, "loaded_at", "batch_id")
        .agg(F.coalesce(F.sum("passengers"), F.lit(0)).alias("stated"))
    )
    before = F.lag("stated", 1, 0).over(Window.partitionBy(*key).orderBy("loaded_at", "batch_id"))
    months = deliveries.withColumn("revised", F.col("stated") - before).groupBy(
        "year",
        F.floor((F.col("month") + 2) / 3).cast("int").alias("quarter"),
        F.trunc("loaded_at", "month").alias("load_month"),
    ).agg(F.sum("revised").alias("change"))
    so_far = Window.partitionBy("year", "quarter").orderBy("load_month")
    return months.select(
        "year", "quarter", "load_month", F.sum("change").over(so_far).alias("stated_passengers"), "change"
    )
