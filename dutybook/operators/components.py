"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path
lengths shrink geometrically with each iteration, and the number of edges never grows. Each step is
an aggregation and a join, so no node's adjacency list is ever collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutybook.operators.skew import join_skewed, look_up
from dutybook.sources.scratch import Scratch, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the lowest id in its component.

    Root nodes have no row of their own.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    with Scratch(edges.sparkSession) as scratch:
        current_edges = scratch.stage(oriented_edges.filter("node > root").distinct())
        while not _is_star_forest(current_edges):
            current_edges = scratch.stage(_small_star(_large_star(current_edges)))
        return stage(current_edges)


def label_components(edges: DataFrame, node_col: str) -> DataFrame:
    """Label each non-isolated node with its component's root (``group_id``) and ``group_size``."""
    labels = connected_components(edges).toDF(node_col, "group_id")
    sizes = labels.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    roots = sizes.withColumn(node_col, F.col("group_id"))
    return join_skewed(labels, sizes, "group_id").unionByName(roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    as_node = edges.select("node", F.lit(True).alias("has_root"))
    as_root = edges.select(F.col("root").alias("node"), F.lit(False).alias("has_root"))
    has_extra_edges = (F.bool_or("has_root") & (F.count("*") > 1)).alias("unsettled")
    return (
        as_node.union(as_root)
        .groupBy("node")
        .agg(has_extra_edges)
        .filter("unsettled")
        .isEmpty()
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    with_min_root = look_up(
        edges, _get_min_roots(edges).withColumnRenamed("node", "root"), "root"
    )
    return with_min_root.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower-id neighbours to its minimum neighbour."""
    min_roots = _get_min_roots(edges)
    neighbour_edges = (
        join_skewed(edges, min_roots, "node")
        .filter("root > lowest")
        .select("root", "lowest")
    )
    return min_roots.union(neighbour_edges).toDF("node", "root").distinct()
