"""Connected components on edge DataFrames.

Alternating *large-star* and *small-star* rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest node in O(log^2 n) rounds.  Each round is a grouped
minimum, a join and a distinct; the edge set is checkpointed between rounds so
lineage stays short and a lost executor recomputes one round only.  The only
values brought to the driver are edge counts for the stop test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).where(
        F.col("u") != F.col("v")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    e = _both_ways(edges)
    m = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        e.join(m, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest among them."""
    e = _both_ways(edges).where(F.col("v") < F.col("u"))
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    linked = e.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Edge count and an order-free 64-bit checksum of the edge set."""
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return (row["n"], row["h"])


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, component (smallest node of its component), size.

    ``nodes`` has column ``node``; ``edges`` has ``u`` and ``v`` of the same type.
    Nodes without edges are components of size one.  Rounds go on until the edges
    no longer change, however long that takes."""
    current = edges.select("u", "v").where(F.col("u").isNotNull() & F.col("v").isNotNull()).distinct()
    current = current.checkpoint(eager=True)
    previous = _fingerprint(current)
    while True:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        now = _fingerprint(current)
        if now == previous:
            break
        previous = now
    # After convergence every edge points from a node to its component's minimum.
    label = current.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    labelled = nodes.select("node").distinct().join(label, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.least(F.col("node"), F.col("node"))).alias("component")
    )
    labelled = labelled.select("node", F.least("node", "component").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")
