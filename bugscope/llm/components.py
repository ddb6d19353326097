"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bugscope.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of the edges ``(a, b)``; a component is its smallest node.

    Alternates two steps until the edges no longer change: link a node's larger
    neighbours, then its smaller ones, to the smallest of them. Neighbours are never gathered:
    each step is a minimum per node and a join, so a node that most edges touch stays spread out.
    An empty edge table gives no rows; loops and repeated edges do no harm.
    """
    edges = stored(_ordered(edges.select("a", "b")), "edges")
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = _ordered(both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        written = Observation()
        edges = _ordered(small.unionAll(lowest.select("a", F.col("low").alias("b"))))
        edges = edges.observe(
            written, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"), F.bit_xor(F.xxhash64("b", "a")).alias("y")
        )
        edges = stored(edges, "edges")
        state = written.get
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
