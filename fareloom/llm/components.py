"""Connected components of a link table, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.llm.storage import stored


def star(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Point every ``other`` of a node, and the node itself, at the smallest of them all."""
    least = edges.groupBy(node).agg(F.min(other).alias("least")) \
        .select(node, F.least(node, "least").alias("least"))
    return edges.join(least, node)


def connected_components(links: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 60) -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    Alternates two steps until the links stop changing: larger neighbours of a
    node are linked to the node's smallest neighbour, then smaller ones are.  Rounds grow
    with the logarithm of the longest chain.  The minimum per node is combined before
    the shuffle, so a node with very many links is no burden.  Links may repeat, run in
    either direction or join a node to itself; an empty table gives an empty result.
    """
    edges = stored(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links")
    before = None
    for _ in range(max_rounds):
        both = edges.where("hi > lo").select(F.col("hi").alias("u"), F.col("lo").alias("v")) \
            .unionByName(edges.where("hi > lo").select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        outward = star(both, "u", "v").where("v > u").select(F.col("v").alias("hi"), F.col("least").alias("lo")) \
            .distinct()
        low = star(outward, "hi", "lo")
        inward = low.select(F.col("lo").alias("hi"), F.col("least").alias("lo")).where("hi > lo") \
            .unionByName(low.select("hi", F.col("least").alias("lo"))).distinct()
        loops = edges.where("hi = lo")
        edges = stored(inward.unionByName(loops), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            nodes = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component"))
            return nodes.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
        before = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
