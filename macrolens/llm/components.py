"""Connected components by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.common import save


def _lowest(edges: DataFrame) -> DataFrame:
    """Written, so that a node with very many neighbours can be split over tasks."""
    return save(edges.groupBy("node").agg(F.min("head").alias("low")), "lowest")


def large_star(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the smallest node next to it."""
    both = edges.union(edges.select(F.col("head").alias("node"), F.col("node").alias("head")))
    low = _lowest(both).select("node", F.least("low", "node").alias("low"))
    return (both.join(low, "node").where("head > node")
            .select(F.col("head").alias("node"), F.col("low").alias("head")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    low = _lowest(edges)
    moved = (edges.join(low, "node").where("head > low")
             .select(F.col("head").alias("node"), F.col("low").alias("head")))
    return moved.union(low).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (node, head)``.

    ``component`` is the smallest node that can be reached.  The two star steps
    alternate until the edges stay as they are, which takes a logarithmic
    number of rounds even on long chains.  Every round is written to the shared
    folder, and nothing but a count and a checksum reaches the driver.
    """
    edges = save(edges.where("node <> head")
                 .select(F.greatest("node", "head").alias("node"),
                         F.least("node", "head").alias("head")).distinct(), "edges")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "head"))).first()
        if mark[0] == 0 or mark == before:
            break
        before = mark
        edges = save(small_star(large_star(edges)), "edges")
    heads = edges.select("head").distinct()
    return (edges.select("node", F.col("head").alias("component"))
            .union(heads.select("head", "head")))
