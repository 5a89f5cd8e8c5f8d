"""Connected components of a link table, computed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.settings import materialize


def _hang_on_smallest(edges: DataFrame, include_self: bool) -> DataFrame:
    """For each node ``u`` of ``(u, v)`` rows: links from its neighbours, and
    from itself where ``include_self``, to the smallest node seen at ``u``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    joined = edges.join(smallest, "u")
    if include_self:
        moved = joined.select(F.col("v").alias("u"), F.col("low").alias("v"))
        moved = moved.unionByName(smallest.select("u", F.col("low").alias("v")))
    else:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` holds pairs of whole numbers ``a, b`` in any order; repeats,
    self-links and rows with a null are harmless.  Returns ``node,
    component`` for nodes that are linked with a smaller one; every other
    node is the smallest of its component.

    Alternates two steps that hang neighbours on the smallest node in reach,
    until nothing moves.  Each step is an aggregation and a join, so neither
    a large component nor its links meet in one task or on the driver, and
    chains shorten by half in each turn.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = materialize(_hang_on_smallest(_hang_on_smallest(both, False), True), "links")
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
