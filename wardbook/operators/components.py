"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The iteration count grows with the log
of the graph size, not with its diameter, and no step collects a high-degree node's neighbours into one list or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import lookup_join
from wardbook.storage.scratch import stash


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return lookup_join(edges, min_nodes, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        lookup_join(edges, min_nodes, ["high"])
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, high, 1, 0, low, 0, 1) AS (node, parents, children)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.max("children").alias("has_children")
    )
    return degrees.filter("parents + has_children > 1").isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by the component's minimum node id."""
    edges = df.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    while True:
        edges = stash(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            roots = edges.selectExpr("low AS node", "low AS component").distinct()
            return edges.selectExpr("high AS node", "low AS component").unionByName(
                roots
            )
