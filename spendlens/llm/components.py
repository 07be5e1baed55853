"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import cut


def _to_least(edges: DataFrame) -> DataFrame:
    """``a, b, least``: each edge with the smallest of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); a component is named by its smallest node.

    Each step links all larger neighbours of a node to its smallest one, then all
    smaller ones, until every node hangs on the smallest of its component. Only
    edges are stored, and a node with very many of them is combined before the shuffle.
    """
    at = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = at.unionByName(at.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_least(large)
        linked = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        at = cut(linked.where("a <> b").distinct())
        now = at.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    return at.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        at.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
