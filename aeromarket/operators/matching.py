"""The nearest of many points in a plane, without comparing all with all.

Squares of several sizes are laid over the plane, each size four times as wide as the one
before. A point looks for the smallest square around it that holds a candidate. That candidate
is at most a diagonal away, so the nearest one lies in this square or the two rings of squares
around it. Where candidates are dense the squares are small, so few are compared. The corners of
the box around a square's candidates say how far the nearest one can be at most; what lies farther
away, squares or candidates, is dropped before the nearest is chosen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Widths of the squares are these powers of 4. Coordinates lie from 0 to below the largest width.
SIZES = range(-4, 4)
RINGS = 2


def _square(size: Column, x: str) -> Column:
    return F.floor(F.col(x) / F.pow(F.lit(4.0), size)).cast("bigint")


def _apart(a: str, b: str) -> Column:
    return (F.col(a) - F.col(b)) * (F.col(a) - F.col(b))


def _gap(cell: str, x: str) -> Column:
    """The square of how far a coordinate lies outside a square's side."""
    width = F.pow(F.lit(4.0), F.col("size"))
    outside = F.greatest(F.col(cell) * width - F.col(x), F.col(x) - (F.col(cell) + 1) * width, F.lit(0.0))
    return outside * outside


def nearest(points: DataFrame, candidates: DataFrame, group: str, tie: Sequence[str]) -> DataFrame:
    """Each point with the candidate of its group that is nearest in (x, y), as the struct ``match``.

    Of equally near candidates the one with the smallest ``tie`` columns counts. Points of
    groups without candidates are left out.
    """
    sizes = F.explode(F.array(*[F.lit(s) for s in SIZES])).alias("size")
    squares = [_square(F.col("size"), "x").alias("cx"), _square(F.col("size"), "y").alias("cy")]
    keys = [group, "size", "cx", "cy"]
    # Of candidates at the same place only one can be a match.
    others = [c for c in candidates.columns if c not in (group, "x", "y", *tie)]
    placed = candidates.groupBy(group, "x", "y").agg(F.min(F.struct(*tie, *others)).alias("candidate"))
    placed = placed.select("*", sizes).select("*", *squares)
    named = points.select("*", F.struct(*points.columns).alias("point"))
    asked = named.select(group, "point", "x", "y", sizes).select("*", *squares)
    boxes = placed.groupBy(*keys).agg(
        F.min("x").alias("left"), F.max("x").alias("right"), F.min("y").alias("bottom"), F.max("y").alias("top")
    )
    farthest = F.greatest(_apart("x", "left"), _apart("x", "right")) + F.greatest(_apart("y", "bottom"), _apart("y", "top"))
    least = asked.join(boxes, keys).groupBy(group, "point", "x", "y").agg(F.min("size").alias("size"), F.min(farthest).alias("reach"))
    rings = F.array(*[F.lit(i) for i in range(-RINGS, RINGS + 1)])
    around = (
        least.select("*", *squares)
        .withColumn("cx", F.explode(F.transform(rings, lambda i: F.col("cx") + i)))
        .withColumn("cy", F.explode(F.transform(rings, lambda i: F.col("cy") + i)))
        .withColumnsRenamed({"x": "px", "y": "py"})
        .where(_gap("cx", "px") + _gap("cy", "py") <= F.col("reach"))
    )
    distance = _apart("x", "px") + _apart("y", "py")
    near = around.join(placed, keys).where(distance <= F.col("reach"))
    best = near.groupBy("point").agg(F.min(F.struct(distance.alias("distance"), "candidate")).alias("best"))
    return best.select("point.*", F.col("best.candidate").alias("match"))
