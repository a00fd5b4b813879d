"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each ``node`` of the edges (a, b)
    is connected with.

    Each round hangs larger neighbours, then smaller ones, below the smallest
    neighbour of a node, until the edges no longer change: a number of rounds
    that grows with the logarithm of the graph. Edges stay in Spark."""
    pairs = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = stored(larger.distinct(), "edges")
        # Every edge now leads down; each node hangs its lower neighbours, and itself, below the lowest.
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        below = pairs.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = stored(below.union(least.select("a", "least")).distinct(), "edges")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = state
