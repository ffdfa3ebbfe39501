"""Connected components of an undirected graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import saved


def _pointed(edges: DataFrame) -> DataFrame:
    """For each node with neighbours: each neighbour and the smallest node next to it or itself."""
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(least, "u")


def _is_done(edges: DataFrame) -> bool:
    """Whether each node has one edge down to a node that has none: a forest of stars."""
    ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")),
                             F.struct(F.col("v").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up"))))
    roles = edges.select(ends.alias("e")).groupBy("e.node").agg(F.sum("e.down").alias("down"), F.max("e.up").alias("up"))
    return roles.where("down > 1 OR (down = 1 AND up = 1)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (u, v)``; the component is its smallest node.

    Each round points the larger neighbours of a node at the smallest node of
    its neighbourhood, then does the same for the smaller ones.  Path lengths
    shrink geometrically, and a node with very many neighbours is only ever
    aggregated or joined, both of which Spark splits over tasks.  Nulls and
    self-loops are ignored; an empty graph has no rows.
    """
    edges = saved(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .distinct(), "edges")
    while not _is_done(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _pointed(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lower = _pointed(large)
        edges = saved(lower.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                      .where("u != v").distinct(), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
