"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lower_neighbours(edges: DataFrame, hub: str) -> DataFrame:
    """The smallest neighbour of each node in column ``hub``, at most the node itself."""
    other = "b" if hub == "a" else "a"
    return edges.groupBy(F.col(hub).alias("hub")).agg(F.least(F.min(other), F.first(hub)).alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(_lower_neighbours(both, "a"), F.col("a") == F.col("hub"))
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    low = _lower_neighbours(edges, "a")
    moved = edges.join(low, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select(F.col("hub"), F.col("low"))).where("a <> b").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row (node, component) per node of ``edges``; a component is named by its smallest node.

    Alternates between linking larger and smaller neighbours to the smallest one
    known, so the number of passes grows with the logarithm of the longest chain.
    No pass gathers a node's neighbours in one place: hubs are pre-aggregated and
    joined back. Edges that hold a null or link a node to itself are ignored.
    """
    a, b = F.col(left), F.col(right)
    now = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    seen = None
    while True:
        count = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if count == seen:
            break
        seen = count
        now = _small_star(_large_star(now)).checkpoint()
    roots = now.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def components_by_key(members: DataFrame) -> DataFrame:
    """(node, component) of every node in ``members`` (node, key), where nodes that share a key are linked.

    Each node is linked to the smallest one of its key, never to all of them. A null key links nothing.
    """
    members = members.select("node", "key").distinct().checkpoint()
    smallest = members.groupBy("key").agg(F.min("node").alias("low"))
    found = connected_components(members.join(smallest, "key"), "node", "low")
    nodes = members.select("node").distinct()
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
