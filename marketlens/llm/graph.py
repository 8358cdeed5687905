"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.blocks import written


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each round hangs every node's larger neighbours, then the node itself with
    its smaller ones, onto the smallest neighbour.  Only minima are gathered, so
    a node with very many links stays cheap.  Rounds end when nothing moves."""
    def star(pairs: DataFrame, large: bool) -> DataFrame:
        if large:
            pairs = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        near = pairs.join(least, "a")
        if large:
            return near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    pairs, before = written(tidy(edges), "links"), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            break
        before = now
        pairs = written(tidy(star(tidy(star(pairs, True)), False)), "links")
    return nodes.join(pairs, nodes.node == pairs.a, "left").select("node", F.coalesce("b", "node").alias("component"))
