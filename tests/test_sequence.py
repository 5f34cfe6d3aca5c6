"""Numbering in a global order matches a whole-table row number."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeromarket.operators.sequence import number_in_order

SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])


def _rows():
    # Many equal load times, ids out of order and a NULL load time.
    base = dt.datetime(2021, 1, 1)
    rows = [((i * 7919) % 503, base + dt.timedelta(days=i % 5)) for i in range(503)]
    rows.append((9999, None))
    return rows


def test_matches_global_row_number(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    got = number_in_order(df, ["loaded_at", "batch_id"], "n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy("loaded_at", "batch_id")).cast("bigint"))
    assert sorted(map(tuple, got.select("batch_id", "n").collect())) == sorted(
        map(tuple, want.select("batch_id", "n").collect())
    )
    assert got.columns == ["batch_id", "loaded_at", "n"]


def test_numbers_are_consecutive_over_many_partitions(spark):
    df = spark.range(0, 10_000).select(F.col("id").alias("batch_id"), (F.col("id") % 13).alias("k"))
    got = number_in_order(df.repartition(37), ["k", "batch_id"], "n")
    assert got.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 10_000, 10_000)
    first = got.where(F.col("n") == 1).first()
    assert (first["k"], first["batch_id"]) == (0, 0)


def test_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert number_in_order(df, ["loaded_at", "batch_id"]).count() == 0
