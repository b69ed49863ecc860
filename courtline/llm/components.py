"""Connected components of graphs that don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.frames import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """Give every node of an undirected graph the smallest node of its component.

    `edges` has columns `a` and `b` of one sortable type; repeated edges, edges in both directions and loops are
    fine, and edges with a null are left out. Returns `node` and `component`, one row per node that has an edge.

    In each round the larger neighbours of a node are linked to its smallest one, then the smaller ones too, until
    the graph consists of stars. Rounds grow with the logarithm of the longest path. A node's neighbours are never
    gathered: only their minimum is, and that is combined before rows move. Each round is written to the shared
    checkpoint folder, so a lost executor costs one round at most.
    """
    ordered = edges.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = checkpointed(ordered.distinct())  # a is never smaller than b
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        raised = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("low"))
        joined = raised.join(lowest, "a")
        next_links = checkpointed(
            joined.select("a", F.col("low").alias("b")).union(joined.select("b", "low")).where("a <> b")
            .union(links.where("a = b")).distinct())
        changed = next_links.exceptAll(links).isEmpty() and links.exceptAll(next_links).isEmpty()
        links = next_links
        if changed:
            break
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b")).distinct().groupBy("node").agg(F.min("component").alias("component"))
