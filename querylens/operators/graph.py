"""Order the nodes of a directed graph, entirely in Spark: groups of mutually dependent nodes, and levels."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.sources.store import cut_lineage


# Edges of a few names: some 100 MB. Larger graphs are joined by a shuffle.
MOST_BROADCAST = 500_000
# Moves along the edges between two stored states: a plan of its own for each would cost more than the move.
_MOVES = 8


def _links(links: DataFrame, count: int) -> DataFrame:
    """``links``, made from ``count`` stored edges: broadcast if they are few, else stored for all moves."""
    return F.broadcast(links) if count <= MOST_BROADCAST else cut_lineage(links)


def _until_stable(state: DataFrame, move: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Repeat ``move``, which marks the rows that it altered as ``changed``, until there are none."""
    while True:
        for _ in range(_MOVES):
            state = move(state)
        state = cut_lineage(state)
        if state.where("changed").isEmpty():
            return state.drop("changed")


def _least_connected(edges: DataFrame, count: int) -> DataFrame:
    """For each node of the ``count`` ``edges`` (node, source): the smallest one of those it depends on and of those that depend on it.

    Both include the node itself. Labels move one edge further at a time, in both directions at once.
    """
    nodes = edges.select("node").union(edges.select("source")).distinct()
    # A node also passes its labels to itself (``needed`` is NULL), so one grouping compares the old with the new.
    links = _links(
        nodes.select("node", F.col("node").alias("to"), F.lit(None).cast("boolean").alias("needed"))
        .unionAll(edges.select(F.col("source").alias("node"), F.col("node").alias("to"), F.lit(True)))
        .unionAll(edges.select("node", F.col("source").alias("to"), F.lit(False))),
        count,
    )
    own, needed = F.col("needed").isNull(), F.col("needed")

    def move(labels: DataFrame) -> DataFrame:
        return (
            labels.join(links, "node")
            .where(own | F.col("changed"))
            .groupBy(F.col("to").alias("node"))
            .agg(
                F.min(F.when(own | needed, F.col("needs"))).alias("needs"),
                F.min(F.when(own | ~needed, F.col("feeds"))).alias("feeds"),
                F.min(F.when(own, F.col("needs"))).alias("needs_before"),
                F.min(F.when(own, F.col("feeds"))).alias("feeds_before"),
            )
            .select("node", "needs", "feeds", F.expr("needs != needs_before OR feeds != feeds_before").alias("changed"))
        )

    return _until_stable(
        nodes.select("node", F.col("node").alias("needs"), F.col("node").alias("feeds"), F.lit(True).alias("changed")), move
    )


def mutual_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, group): nodes that depend on each other, directly or through chains, share their smallest node as group.

    ``nodes`` has each node once; ``edges`` (node, source) may repeat. A node whose
    smallest source and smallest dependent agree forms a group with it. Edges
    between nodes with different ones cannot lie within a group, and are
    left out of the next search, until none are left.
    """
    found = []
    left = cut_lineage(edges.where("node != source").distinct())
    while count := left.count():
        labels = _least_connected(left, count)
        found.append(labels.where("needs = feeds").select("node", F.col("needs").alias("group")))
        open_ = labels.where("needs != feeds").select("node", F.struct("needs", "feeds").alias("label"))
        of_source = open_.toDF("source", "source_label")
        left = cut_lineage(
            left.join(open_, "node").join(of_source, "source").where("label = source_label").select("node", "source")
        )
    if not found:
        return nodes.select("node", F.col("node").alias("group"))
    grouped = reduce(DataFrame.unionAll, found)
    return nodes.join(grouped, "node", "left").select("node", F.coalesce("group", "node").alias("group"))


def levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, level): 1 without a source, else one more than the highest level of a node's sources.

    ``edges`` (node, source) must not have cycles. One move for each level.
    """
    edges = cut_lineage(edges.distinct())
    # ``up`` is 0 where a node passes its level to itself.
    links = _links(
        nodes.select("node", F.col("node").alias("to"), F.lit(0).alias("up"))
        .unionAll(edges.select(F.col("source").alias("node"), F.col("node").alias("to"), F.lit(1))),
        edges.count(),
    )

    def move(placed: DataFrame) -> DataFrame:
        return (
            placed.join(links, "node")
            .where("up = 0 OR changed")
            .groupBy(F.col("to").alias("node"))
            .agg(F.max(F.col("level") + F.col("up")).alias("level"), F.max(F.when(F.col("up") == 0, F.col("level"))).alias("before"))
            .select("node", "level", (F.col("level") > F.col("before")).alias("changed"))
        )

    return _until_stable(nodes.select("node", F.lit(1).cast("long").alias("level"), F.lit(True).alias("changed")), move)


def greatest_fed(values: DataFrame, edges: DataFrame) -> DataFrame:
    """``values`` (node, value) with each value raised to the greatest one among the node and all that depend on it.

    ``edges`` has (node, source): the node depends on the source, both of them in
    ``values``. News move one edge further at a time, so cycles end as well.
    """
    values = cut_lineage(values.select("node", "value", F.col("value").isNotNull().alias("changed")))
    edges = cut_lineage(edges)
    links = _links(
        values.select("node", F.col("node").alias("to"), F.lit(True).alias("own"))
        .unionAll(edges.select("node", F.col("source").alias("to"), F.lit(False))),
        edges.count(),
    )

    def move(values: DataFrame) -> DataFrame:
        return (
            values.join(links, "node")
            .where("own OR changed")
            .groupBy(F.col("to").alias("node"))
            .agg(F.max("value").alias("value"), F.max(F.when(F.col("own"), F.col("value"))).alias("before"))
            .select("node", "value", (~F.col("value").eqNullSafe(F.col("before"))).alias("changed"))
        )

    return _until_stable(values, move)
