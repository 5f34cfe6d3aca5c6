"""The route network: airports linked by scheduled passenger service, per year.

Two questions are asked of it:

* ``connected_airports``: which airports are joined by a chain of routes in
  either direction, each group named by its smallest airport id;
* ``hub_legs``: how many legs it takes at least to fly from each hub to every
  airport it reaches, following route direction.

Both are iterative joins over the year's distinct links, one round per step,
with the round's result checkpointed to the shared folder so that lineage stays
short and a lost executor recomputes one round, not all of them. Links are made
distinct before any round (partial aggregation absorbs a hub at one end of a
tenth of the lines), so the work per round grows with routes, not lines.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromarket.operators.joins import checked_broadcast
from aeromarket.sources.storage import shared_root


def flown_links(lines: DataFrame, service_class: str = "F") -> DataFrame:
    """Distinct directed links (year, src, dst) of lines of the class with passengers > 0."""
    flown = lines.where((F.col("class") == service_class) & (F.col("passengers") > 0))
    return flown.select(
        "year", F.col("origin_airport_id").alias("src"), F.col("dest_airport_id").alias("dst")
    ).distinct()


def connected_airports(links: DataFrame) -> DataFrame:
    """Per year and airport: component_id (smallest airport id of its group) and component_size.

    Each round gives every airport the smallest label among its own and its
    neighbours', then replaces each label by the label of the airport it names
    (pointer jumping), which roughly halves the remaining distance per round.
    Labels only decrease and stay inside the component, so the loop ends when no
    label changes, with every airport labelled by its component's minimum.
    """
    shared_root(links.sparkSession)
    undirected = (
        links.select("year", F.col("src").alias("a"), F.col("dst").alias("b"))
        .unionByName(links.select("year", F.col("dst").alias("a"), F.col("src").alias("b")))
        .where(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint()
    )
    nodes = (
        links.select("year", F.col("src").alias("node"))
        .unionByName(links.select("year", F.col("dst").alias("node")))
        .distinct()
    )
    labels = nodes.withColumn("label", F.col("node")).checkpoint()
    while True:
        neighbour_min = (
            undirected.join(labels.withColumnRenamed("node", "b"), ["year", "b"])
            .groupBy("year", "a")
            .agg(F.min("label").alias("nmin"))
            .withColumnRenamed("a", "node")
        )
        spread = labels.join(neighbour_min, ["year", "node"], "left").select(
            "year", "node", F.least("label", F.coalesce("nmin", "label")).alias("label")
        )
        parent = spread.select("year", F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = spread.join(parent, ["year", "label"], "left").select(
            "year", "node", F.least("label", F.coalesce("grand", "label")).alias("label")
        ).checkpoint()
        changed = (
            jumped.alias("n").join(labels.alias("o"), ["year", "node"])
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("year", "label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["year", "label"]).select(
        "year",
        F.col("node").alias("airport_id"),
        F.col("label").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )


def hub_legs(
    links: DataFrame, hubs: DataFrame, consolidate_every: int = 8
) -> DataFrame:
    """Per year, hub and reachable airport: the fewest legs from the hub (at least 1).

    A breadth-first search from all hubs of all years at once: round k extends
    the airports first reached in round k - 1 by one leg and keeps those not
    reached before. ``links`` must not contain loops (src = dst); the hub itself
    is never reported, even when a cycle leads back to it.
    """
    shared_root(links.sparkSession)
    edges = links.where(F.col("src") != F.col("dst")).checkpoint()
    hub_ids = checked_broadcast(hubs.select(F.col("airport_id").alias("src")).distinct())
    start = edges.join(hub_ids, "src", "left_semi").select(
        "year", F.col("src").alias("hub"), F.col("src").alias("node")
    ).distinct()
    reached = start.withColumn("legs", F.lit(0)).checkpoint()
    frontier = reached
    for legs in count(1):
        step = (
            frontier.join(edges.withColumnRenamed("src", "node"), ["year", "node"])
            .select("year", "hub", F.col("dst").alias("node"))
            .distinct()
            .join(reached, ["year", "hub", "node"], "left_anti")
            .withColumn("legs", F.lit(legs))
            .checkpoint()
        )
        if step.limit(1).count() == 0:
            break
        # Every part of the union is checkpointed, so the airports reached so far are
        # not rewritten each round; every ``consolidate_every`` rounds the union is
        # written as one table, which bounds the plan on graphs of long diameter.
        reached = reached.unionByName(step)
        if legs % consolidate_every == 0:
            reached = reached.checkpoint()
        frontier = step
    return reached.where(F.col("legs") > 0).select(
        "year",
        F.col("hub").alias("hub_airport_id"),
        F.col("node").alias("airport_id"),
        F.col("legs").cast("int"),
    )
