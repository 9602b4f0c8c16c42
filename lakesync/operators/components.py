"""Connected components on DataFrames, in few rounds whatever the shape.

``star_components`` alternates two steps over the links until they no longer
change.  The large-star step ties every larger neighbour of a node to the
node's smallest neighbour; the small-star step does the same with the smaller
neighbours.  Every component shrinks to a star around its smallest node in a
number of rounds that grows with the logarithm of its longest chain.

Smallest neighbours come from an aggregate with map-side partial aggregation,
joined back to the links, so a node with very many links is never gathered in
one row or window.  Each round is checkpointed into the session's shared
folder, which cuts the lineage and lets lost executors recover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``(a, b)``.

    The component is its smallest node.  Nodes without a link to another node
    are not returned.
    """
    def state(edges: DataFrame):
        return edges.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges = edges.distinct().checkpoint()
    before, after = None, state(edges)
    while before != after:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        before, after = after, state(edges)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def connected_components(links: DataFrame, node: str, group: str) -> DataFrame:
    """``node, component`` where nodes that share a group belong together.

    Each node is linked to the smallest node of its groups, so a group costs
    as many links as it has members.  Rows with a NULL node or group are left
    out; a node alone in its groups is its own component.
    """
    members = links.select(F.col(node).alias("a"), F.col(group).alias("g")).where(
        F.col("a").isNotNull() & F.col("g").isNotNull()
    ).distinct().checkpoint()
    hubs = members.groupBy("g").agg(F.min("a").alias("b"))
    found = star_components(members.join(hubs, "g").select("a", "b"))
    return members.select(F.col("a").alias("node")).distinct().join(found, "node", "left").select(
        F.col("node").alias(node), F.coalesce("component", "node").alias("component")
    )
