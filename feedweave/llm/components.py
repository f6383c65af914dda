"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave import workspace


def _hang(edges: DataFrame) -> DataFrame:
    """(a, b, least): each edge with the smallest neighbour of `a`, or `a` itself if smaller."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    # Another form of the key gives the join exchanges of its own, which Spark can split where a node has many edges.
    least = least.select(F.bitwise_not("a").alias("key"), "least")
    return edges.join(least, F.bitwise_not("a") == F.col("key")).drop("key")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of `edges` (a, b): the component is its smallest node.

    Each round ties every node's neighbours to the smallest of them. Rounds grow
    with the logarithm of the longest path, and each is written before the next.
    Edges from a node to itself are ignored.
    """
    spark = edges.sparkSession
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = workspace.materialize(edges, spark, "star"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = _hang(large)
        small = tied.select("a", F.col("least").alias("b")).union(
            tied.where("b != least").select("b", F.col("least").alias("b"))).distinct()
        edges = workspace.materialize(small, spark, "star")
        was, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if was == state:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
