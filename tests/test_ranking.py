"""The bucketed rank equals a plain window rank, ties and NULLs included."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from aeromarket.operators.ranking import rank_within


def test_bucketed_rank_equals_window_rank(spark):
    rows = [(g, i, None if i % 97 == 0 else (i * 37) % 50) for g in ("a", "b") for i in range(600)]
    rows += [("c", 1, None), ("c", 2, None), ("d", 1, 5)]
    df = spark.createDataFrame(rows, "g string, k int, v bigint")
    got = {(r.g, r.k, r.rank) for r in rank_within(df, ["g"], "v", buckets=8).collect()}
    plain = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))))
    assert got == {(r.g, r.k, r.rank) for r in plain.collect()}


def test_one_bucket_and_many_buckets_agree(spark):
    df = spark.range(0, 1000).select(F.lit(1).alias("g"), F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    one = {(r.k, r.rank) for r in rank_within(df, ["g"], "v", buckets=1).collect()}
    many = {(r.k, r.rank) for r in rank_within(df, ["g"], "v", buckets=50).collect()}
    assert one == many
