"""Connected components of an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of `edges` (a, b); root is the smallest node reachable.

    Each round hangs every node's neighbours under their smallest member, first for larger
    and then for smaller neighbours. The number of rounds grows with the logarithm of the
    longest path, and a round moves one row per edge. NULL ends and loops are left out; an
    empty table gives an empty result. Rounds are checkpointed, so a lost executor costs at
    most one round.
    """
    edges = _oriented(edges.select("a", "b")).checkpoint()
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _oriented(larger)
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _oriented(smaller.unionByName(lowest.select("a", F.col("low").alias("b")))).checkpoint()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
