"""Connected components of a large graph by alternating star operations.

Each round hangs every node's larger neighbours, then its smaller ones, on the
smallest node in reach. The edges stay as many or fewer, and the graph becomes
a set of stars in a number of rounds that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsift.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    return (both.where("v > u").join(low, "u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them (u > v)."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(low, "u").where("v <> low").select(F.col("v").alias("u"),
                                                          F.col("low").alias("v"))
    return moved.unionByName(low.select("u", F.col("low").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(u, v)`` to the smallest node of its component.

    Returns (node, component); a component's smallest node maps to itself.
    Loops, repeated edges and edges with a null end count as absent. Every round
    is written to the shared folder, so a lost executor costs one round at most;
    only the edge count and a checksum reach the driver.
    """
    edges = materialize(edges.where("u <> v")
                        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
