"""Connected components of large graphs, as joins over their edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.tables import written


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a")).where("a != b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node connected with it, for every node of an edge (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each step keeps
    the number of edges within bounds, also around nodes with very many neighbours.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    state = _fingerprint(edges)
    while True:
        around = _both_ways(edges)
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # The smallest node of a component reaches all its neighbours; others keep the link to their own smallest.
        kept = lowest.where("low < a").select("a", F.col("low").alias("b"))
        edges = large.union(kept).where("a != b").distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        small = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.union(smallest.select("a", F.col("low").alias("b"))).where("a != b").distinct()
        edges = written(edges, "edges")
        now = _fingerprint(edges)
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = now
