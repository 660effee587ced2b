"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.operators.common import materialize


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, or the node itself if that is smaller. The minimum is taken
    before the shuffle, so a node with very many neighbours costs one row per task."""
    return edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))


def _lead_larger(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to its smallest one."""
    both = edges.union(edges.select("b", "a"))
    return (both.filter("b > a").join(_nearest(both), "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _lead_smaller(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = _nearest(edges)
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
    return moved.union(least.select("a", "least")).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for every node that has an edge.

    Edges have no direction and may repeat; loops and edges with a missing end are ignored. Two steps
    alternate until nothing changes: larger neighbours, then smaller ones, are tied to the smallest node
    in reach. The number of rounds grows with the logarithm of the longest chain. No step gathers a
    node's neighbours, so a hub is an ordinary skewed join key. Each round is a reliable checkpoint.
    """
    known = edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
    known = known.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        known = materialize(_lead_smaller(_lead_larger(known)))
        # Order-free digest of the edge set; exact sums, so equal sets have equal digests.
        now = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return known.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
                known.select("b", F.col("b").alias("label")).distinct())
        state = now
