"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.joins import lookup_join
from claimloom.sources.scratch import Workspace, materialize


def connected_components(
    graph_df: DataFrame, src_col: str, dst_col: str, max_files: int = 2**31 - 1
) -> DataFrame:
    """Return ``node`` and ``component`` (minimum node ID) for each node connected to another node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Even a long chain converges in a logarithmic number of iterations,
    and the edge count never grows. Each iteration is checkpointed to at most ``max_files`` files,
    so losing an executor recomputes at most one iteration.
    """
    edges_df = graph_df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    with Workspace(graph_df.sparkSession, "component-passes") as workspace:
        edges_df = workspace.keep(edges_df.distinct().coalesce(max_files))
        while not _is_star_forest(edges_df):
            edges_df = workspace.keep(
                _small_star(_large_star(edges_df)).coalesce(max_files)
            )
        members_df = edges_df.selectExpr("high AS node", "low AS component")
        roots_df = edges_df.selectExpr("low AS node", "low AS component").distinct()
        return materialize(
            members_df.unionByName(roots_df).coalesce(max_files), "components"
        )


def _find_min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it is smaller."""
    joined_df = lookup_join(edges_df, _find_min_neighbours(edges_df, "low"), ["low"])
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(edges_df, _find_min_neighbours(edges_df, "high"), ["high"])
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        edges_df.selectExpr("stack(2, high, true, low, false) AS (node, has_lower)")
        .groupBy("node")
        .agg(F.expr("bool_or(has_lower) AND count(*) > 1").alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
