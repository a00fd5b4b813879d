"""Groups of nodes that links connect, directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For links (a, b), whichever way they point: each linked ``node`` and the
    smallest node of its ``group``. A link of a node with itself or with NULL
    connects nothing.

    Every round, all nodes that a node is linked with are hung below the smallest
    of them, until nothing changes; a chain takes about the logarithm of its
    length. ``store`` writes a DataFrame and reads it back, which keeps the plan
    of a round short and lets Spark split the links of a node that has very many.
    """
    known = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    known, before = store(known), None
    while True:
        for upwards in (True, False):
            both = known.union(known.select("b", "a")) if upwards else known
            least = store(both.groupBy("a").agg(F.min("b").alias("least")))
            # Larger neighbours go below the smallest of the node and its neighbours,
            # then the node's smaller neighbours, and the node, below the smallest one.
            low = F.least("a", "least")
            near = both.join(least, "a")
            if upwards:
                hung = near.where("b > a").select(F.col("b").alias("a"), low.alias("b"))
            else:
                hung = near.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                hung = hung.union(least.select("a", "least"))
            known = store(hung.distinct())
        state = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = known.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
            return known.select(F.col("a").alias("node"), F.col("b").alias("group")).union(roots)
        before = state
