"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.lineage import checkpointed


def _to_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node to its smallest neighbour (or itself).

    ``edges`` has both directions when all neighbours count, else only those
    from a node to its smaller neighbours.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = edges.join(least, "a")
    if smaller_only:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Alternates two linking steps that keep components and shorten paths, until
    every node hangs on its component's smallest node.  Each step pre-aggregates
    and joins edge tables, so one node with very many edges is no bottleneck;
    each round's edges are checkpointed.  Self links are dropped.
    """
    now = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .distinct())
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = checkpointed(_to_smallest(_to_smallest(both, False), True))
