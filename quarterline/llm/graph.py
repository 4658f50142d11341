"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.llm.storage import stored


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie every node's neighbours to the smallest node around it.

    With ``larger_only`` the neighbours above the node move; without it those below, and the
    node itself. Taking turns, the two leave one star around each component's smallest node.
    """
    away = edges.select(F.col("b").alias("node"), F.col("a").alias("near"))
    if larger_only:
        away = away.union(edges.select(F.col("a").alias("node"), F.col("b").alias("near")))
    least = away.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    moved = away.join(least, "node")
    if larger_only:
        moved = moved.where(F.col("near") > F.col("node")).select(F.col("least").alias("a"), F.col("near").alias("b"))
    else:
        moved = moved.select(F.col("least").alias("a"), F.explode(F.array("near", "node")).alias("b"))
    return moved.where("a < b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: columns ``node``, ``component``.

    ``edges`` has long columns ``a`` and ``b`` with a < b. Rounds grow with the logarithm of the
    longest path, and no node's neighbours are ever gathered in one task.
    """
    edges = stored(edges.select("a", "b").distinct(), "edges")
    state = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    leaves = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return leaves.union(edges.select("a", "a").distinct())
