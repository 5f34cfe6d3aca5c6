"""Numbering rows in a global order without sending them through one task.

A window ordered over the whole table (``row_number().over(Window.orderBy(...))``)
moves every row into a single partition. Here the rows are range-partitioned on
the order instead, each partition numbers its own rows, and a partition's first
number is the count of rows in the partitions before it. Only one row per
partition (its size) is gathered, so the cost grows with the number of
partitions, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 1, 2, 3, ... following ``order`` ascending.

    ``order`` must identify a row (ties would be numbered in no fixed order). The
    range-partitioned rows are checkpointed first: range bounds come from a sample,
    and the partition sizes and the numbering must see the same bounds, even when a
    lost executor forces a stage to be recomputed.
    """
    cols = list(order)
    ranged = df.repartitionByRange(*cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*cols)))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select("_part", "_start")
    )
    # One row per partition of ``ranged``: its size is bounded by the partition count.
    return (
        local.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + F.col("_pos")).cast("bigint"))
        .drop("_part", "_pos", "_start")
    )
