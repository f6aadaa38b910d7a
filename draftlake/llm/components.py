"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlake.operators.checkpoints import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.filter("near > node").join(least, "node")
            .select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the first two columns of ``links``: root is the smallest
    node that can be reached. Nodes without a link to another node are left out.

    Alternates large-star and small-star steps until the links form stars around the roots.
    Each step joins links with one minimum per node, so a node with very many links is
    aggregated before the shuffle and split after it; links are written between steps."""
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = materialize(edges, "links")
    state = None
    while True:
        now = tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())
        if now == state or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select("low", "low").distinct())
        edges, state = materialize(_small_star(_large_star(edges)), "links"), now
