"""Groups of things that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromarket.sources.storage import materialize


def connected(links: DataFrame) -> DataFrame:
    """For every end of a link: node and group, the smallest node it is joined to.

    ``links`` has columns a and b. Each round hangs the larger neighbours of a node under the
    smallest one, then the smaller ones, so that chains shrink to stars in few rounds. A round
    keeps one row for each node at most beyond the links it began with. It ends when a round
    changes nothing.
    """
    ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges, before = materialize(links.select(*ends).where("a != b").distinct(), "links"), None
    while True:
        mark = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
            )
        before = mark
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
        edges = materialize(small.select("e.a", F.col("e.least").alias("b")).where("a != b").distinct(), "links")
