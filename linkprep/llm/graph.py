"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as ``id`` and ``component`` (its smallest node).

    ``links`` has the long columns ``a`` and ``b``. Each round links all larger
    neighbours of a node, then all smaller ones, to its smallest neighbour (large-star
    and small-star steps), until every component is a star around its smallest node.
    The number of rounds grows with the logarithm of the longest path, links never
    outnumber the given ones, and each round is checkpointed.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    # From here on a > b.
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    now = state(edges)
    while now[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(below, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = small.where("a != b").distinct().checkpoint()
        before, now = now, state(edges)
        if now == before:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
