"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadlens.llm import tables


def _to_least(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the least of the node and all its neighbours."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).toDF("a", "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it is tied to, for every node with a neighbour.

    ``edges`` has two columns of one orderable type, never null.  The two steps
    alternate until no edge changes; then each node is tied to its component
    alone.  The number of turns grows with the logarithm of the longest path.
    Each turn is saved, so the next doesn't repeat it.
    """
    edges = edges.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        edges = tables.keep(edges, "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = _to_smaller(_to_least(edges))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)
