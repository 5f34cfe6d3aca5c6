"""Curation of delivered market lines: validation, conforming to the lookups, restatements.

Carriers deliver one file of lines per month, later files with late lines and
corrections that restate earlier figures. The functions here turn those lines
into the tables analyses read:

* ``rejection_reason``: lines that break the table's rules go
  to a quarantine with the first rule they break, the rest load unchanged;
* ``conform``: names, codes, class and quarter made consistent with the lookups;
* ``current_snapshot``: the table as currently stated, where the latest batch
  holding a line for a natural key restates every earlier line of that key.

All three are row-wise or keyed by a small natural key, so they run as one scan
and at most one shuffle on the key, whatever the size of the fact table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromarket.functions.identity import row_identity
from aeromarket.functions.text import strip_space
from aeromarket.operators.joins import checked_broadcast

# Service classes: F scheduled passenger, L non-scheduled passenger,
# G scheduled cargo, P non-scheduled cargo.
SERVICE_CLASSES = ("F", "L", "G", "P")

# A carrier's line for one directed airport pair, month and class; a later batch
# holding the same key restates the earlier ones.
NATURAL_KEY = ("year", "month", "airline_id", "origin_airport_id", "dest_airport_id", "class")


def rejection_reason(month: str = "month", quarter: str = "quarter", cls: str = "class") -> Column:
    """The first rule a line breaks, or NULL for a valid line.

    Rules: month present and in 1..12; quarter present and equal to
    (month + 2) div 3; class exactly one of F, L, G, P (lower case and NULL fail);
    passengers, freight and mail not negative (NULL is allowed).
    """
    m, q, c = F.col(month), F.col(quarter), F.col(cls)
    return (
        F.when(m.isNull(), F.lit("month missing"))
        .when((m < 1) | (m > 12), F.lit("month out of range"))
        .when(q.isNull(), F.lit("quarter missing"))
        .when(q != F.floor((m + 2) / 3), F.lit("quarter does not match month"))
        .when(c.isNull() | ~c.isin(*SERVICE_CLASSES), F.lit("unknown service class"))
        .when(F.col("passengers") < 0, F.lit("negative passengers"))
        .when(F.col("freight") < 0, F.lit("negative freight"))
        .when(F.col("mail") < 0, F.lit("negative mail"))
    )


def conform(lines: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Every line conformed to the lookups; one output row per input row.

    * ``unique_carrier_name``: the lookup's current name of the airline id, else the
      reported name trimmed;
    * ``origin``/``dest``: the lookup's code where the reported code is NULL;
    * city names: the lookup's label of the airport id, else the reported label trimmed;
    * ``class``: trimmed and upper-cased; ``quarter``: (month + 2) div 3.

    The lookups are joined by id with a left join, so no line is lost or repeated
    (ids are unique in both lookups). Both are size-checked before they are
    broadcast; a lookup too large to ship is joined by shuffle instead.
    """
    cars = checked_broadcast(carriers.select(
        F.col("airline_id").alias("_c_id"), F.col("carrier_name").alias("_c_name")))
    orig = checked_broadcast(airports.select(
        F.col("airport_id").alias("_o_id"), F.col("code").alias("_o_code"),
        F.col("city_name").alias("_o_city")))
    dest = checked_broadcast(airports.select(
        F.col("airport_id").alias("_d_id"), F.col("code").alias("_d_code"),
        F.col("city_name").alias("_d_city")))
    joined = (
        lines.join(cars, lines["airline_id"] == cars["_c_id"], "left")
        .join(orig, F.col("origin_airport_id") == F.col("_o_id"), "left")
        .join(dest, F.col("dest_airport_id") == F.col("_d_id"), "left")
    )
    replaced = {
        "quarter": F.floor((F.col("month") + 2) / 3).cast("int"),
        "class": F.upper(strip_space(F.col("class"))),
        "unique_carrier_name": F.coalesce(F.col("_c_name"), strip_space(F.col("unique_carrier_name"))),
        "origin": F.coalesce(F.col("origin"), F.col("_o_code")),
        "dest": F.coalesce(F.col("dest"), F.col("_d_code")),
        "origin_city_name": F.coalesce(F.col("_o_city"), strip_space(F.col("origin_city_name"))),
        "dest_city_name": F.coalesce(F.col("_d_city"), strip_space(F.col("dest_city_name"))),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in lines.columns])


def current_snapshot(lines: DataFrame, key: Sequence[str] = NATURAL_KEY) -> DataFrame:
    """The lines as currently stated: an upsert of every batch by natural key, in load order.

    For each key (NULL a value of its own) the winning batch is the one with the
    latest ``loaded_at`` among the batches holding lines of that key, ties to the
    larger ``batch_id`` (lines without one are a batch, the smallest); its lines replace all others of the key, and lines
    identical in every column appear once. Applying the batches one by one as
    upserts gives the same table, so the snapshot is computed in one pass.

    Whole lines are shuffled once, by key, and sorted there with the latest batch first
    and equal lines (by 128 bits of hash) side by side. Before that each batch of rows
    drops its own copies, so a line repeated a million times moves as a few rows.
    """
    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch.select(["identity_1", "identity_2"])]).append_column("at", pa.array(np.arange(batch.num_rows)))
            yield batch.take(rows.group_by(["identity_1", "identity_2"], use_threads=False).aggregate([("at", "min")])["at_min"].combine_chunks())

    named = lines.select("*", *row_identity(lines.columns))
    version, identity = ["loaded_at", "batch_id"], ["identity_1", "identity_2"]
    order = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in version], *identity)
    return (
        named.mapInArrow(once, named.schema).repartition(*key)
        .select("*", *[F.first(c).over(order).alias(f"latest_{c}") for c in version], *[F.lag(c).over(order).alias(f"before_{c}") for c in identity])
        .where(" and ".join(f"{c} <=> latest_{c}" for c in version))
        .where("not (identity_1 <=> before_identity_1 and identity_2 <=> before_identity_2)")
        .select(*lines.columns)
    )
