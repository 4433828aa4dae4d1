"""Connected components of a graph given as a DataFrame of links, entirely in Spark.

Links are rewired in rounds (every node's larger neighbours move to its
smallest one, then its smaller neighbours do) until each component is a star
around its smallest node. The number of rounds grows with the logarithm of the
longest path. A hub's links are joined, never gathered, so Spark can split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.sources.store import cut_lineage


def _stars(links: DataFrame) -> DataFrame:
    """Links (high, low) between distinct nodes, high above low."""
    return links.where("high != low").select(
        F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")
    ).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node at most, and on none that hangs itself."""
    roles = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    role = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return role.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def connected_components(links: DataFrame, one: str = "a", other: str = "b") -> DataFrame:
    """Rows (node, component) for every node that is not the smallest of its component.

    ``component`` is the component's smallest node. Links to itself, repeated
    links and either direction are allowed; no links give no rows.
    """
    edges = cut_lineage(_stars(links.select(F.col(one).alias("high"), F.col(other).alias("low"))))
    while not _settled(edges):
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("x", "y")
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        up = both.join(least, "x").where("y > x").select(F.col("y").alias("high"), F.col("m").alias("low"))
        least = up.groupBy("high").agg(F.min("low").alias("m"))
        down = up.join(least, "high").select(F.col("low").alias("high"), F.col("m").alias("low"))
        edges = cut_lineage(_stars(down.unionAll(least.select("high", F.col("m").alias("low")))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
