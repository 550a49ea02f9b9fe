"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.text import stored


def _to_lowest(edges: DataFrame, keep_lower: bool) -> DataFrame:
    """Tie the neighbours ``v`` of each node ``u``, and ``u`` itself, to the lowest node among them.

    The lowest neighbour comes from a partially aggregated minimum and goes back
    by a join, so a node with very many neighbours is never gathered in one task.
    """
    lowest = edges.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    tied = edges.join(lowest, "u")
    moved = tied.select(F.col("v").alias("u"), F.col("low").alias("v"))
    if keep_lower:
        moved = moved.union(tied.select("u", F.col("low").alias("v")))
    else:
        moved = tied.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.where(F.col("u") > F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``u, v``); a component is named by its lowest node.

    Each round replaces edges by edges to lower nodes until every component is a
    star around its lowest node; the number of rounds grows with the logarithm
    of the longest chain. Nodes without edges do not appear.
    """
    state = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    lower = F.struct(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = stored(edges.where("u <> v").select(lower.alias("e")).select("e.*").distinct())
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = stored(_to_lowest(_to_lowest(both, keep_lower=False), keep_lower=True))
        after = state(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
