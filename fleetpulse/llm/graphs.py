"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: columns node, component.

    ``edges`` has the long columns a and b; a node without an edge to another
    does not appear. Alternates two steps until nothing changes: every node's
    larger neighbours move to its smallest neighbour, then its smaller ones do.
    The number of edges never grows, a round is a few shuffles of them, and the
    number of rounds grows with the logarithm of the graph's size. Each round is
    written to the checkpoint folder; only a row count and a checksum reach the
    driver.
    """
    pairs = saved(edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "edges")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before:
            return pairs.select("node", F.col("low").alias("component")).union(pairs.select("low", "low").distinct())
        before = state
        pairs = saved(_smaller_neighbours(_larger_neighbours(pairs)), "edges")


def _larger_neighbours(pairs: DataFrame) -> DataFrame:
    both = pairs.select("node", F.col("low").alias("other")).union(pairs.select("low", "node"))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("low")).distinct()


def _smaller_neighbours(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("node").agg(F.min("low").alias("least"))
    moved = pairs.join(least, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.union(least).distinct()
