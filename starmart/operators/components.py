"""Connected components of a link table, by repeated joins that shorten every path to its smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``a``, ``b`` with ``low``: the smallest neighbour of ``a``."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(low, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node but the smallest ones.

    ``links`` has the columns ``a`` and ``b``, in any direction; loops are ignored.
    Each round links larger neighbours, then smaller ones, to a node's smallest
    neighbour.  The number of rounds grows with the logarithm of the longest chain.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        larger = (_to_smallest(both).where("b > a")
                  .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        smaller = _to_smallest(larger).select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = materialize(smaller.select("e.a", "e.b").where("a > b").distinct())
