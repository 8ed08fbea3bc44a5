"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armwatch.llm.storage import written


def _star(edges: DataFrame, towards: DataFrame) -> DataFrame:
    """Re-hangs each edge of ``edges`` (node, other) on the smallest neighbour that ``towards`` knows for node."""
    smallest = towards.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    hung = edges.join(smallest, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    own = smallest.select("node", F.col("least").alias("other"))
    return hung.unionByName(own).where("node != other").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one other that itself hangs on none."""
    hangs = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("root"))
    roots = edges.select(F.col("other").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("root"))
    ends = hangs.unionByName(roots).groupBy("node").agg(F.sum("up").alias("up"), F.max("root").alias("root"))
    return ends.where(F.col("up") + F.col("root") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest reachable node) for every node of ``edges`` (node, other).

    Alternates two steps until every node hangs on its component's smallest: hang
    larger neighbours on the smallest one, then hang smaller neighbours on it.  The
    number of rounds grows with the logarithm of the longest path; each round is
    joins and partial aggregations, and no neighbour list is ever collected.
    """
    down = F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    edges = written(edges.where("node != other").select(*down).distinct(), "edges")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(both.where("other > node"), both).select(*down).distinct()
        edges = written(_star(large, large).select(*down).distinct(), "edges")
    roots = edges.select(F.col("other").alias("node")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
