"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.frames import checkpoint_and_clean_shuffle

_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Roots have no row of their own. Steps use only aggregations and joins, so high-degree nodes are
    spread across tasks. The number of iterations grows logarithmically with path length.
    """
    directed_cols = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    edges = checkpoint_and_clean_shuffle(
        edges.toDF("a", "b").filter("a != b").select(*directed_cols)
    )
    # No step increases the edge count, so the initial count is an upper bound.
    n_tasks = edges.count() / _EDGES_PER_TASK

    def with_min_neighbor(pairs: DataFrame) -> DataFrame:
        min_neighbors = pairs.groupBy("node").agg(
            F.least(F.min("root"), "node").alias("lowest")
        )
        return pairs.join(
            checkpoint_and_clean_shuffle(min_neighbors, n_tasks).hint("merge"), "node"
        )

    while not _is_star_forest(edges):
        large_star = with_min_neighbor(
            edges.union(edges.select("root", "node"))
        ).filter("root > node")
        edges = checkpoint_and_clean_shuffle(
            large_star.select("root", "lowest").toDF("node", "root"), n_tasks
        )
        small_star = with_min_neighbor(edges).select(
            F.explode(F.array("node", "root")), "lowest"
        )
        edges = checkpoint_and_clean_shuffle(
            small_star.toDF("node", "root").filter("node != root").distinct(), n_tasks
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has at most one root and no node is also a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) as (end, points)")
    degrees = endpoints.groupBy("end").agg(
        F.sum("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") > 0) & (F.col("edges") > 1)).count() == 0
