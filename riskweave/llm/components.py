"""Connected components implemented with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.runtime import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the ``(node, other)`` edges.

    The root is the smallest node in its component. In each iteration, a node keeps only its smallest neighbour and
    reattaches the others to it, while every edge advances one hop (pointer jumping). Path lengths halve, so few
    iterations are needed. Both joins read materialized inputs, which lets Spark split the skewed partitions of
    high-degree nodes.
    """
    edges = _canonicalize_edges(edge_list.selectExpr("node", "other", "true AS moved"))
    while edges.filter("moved").count():
        parents = materialize(edges.groupBy("node").agg(F.min("other").alias("parent")))
        next_hops = parents.selectExpr("node AS other", "parent AS beyond")
        joined = edges.join(parents, "node").join(next_hops, "other", "left")
        edges = _canonicalize_edges(
            joined.selectExpr(
                "IF(other = parent, node, parent) AS node",
                "coalesce(beyond, other) AS other",
                "other != parent OR beyond IS NOT NULL AS moved",
            )
        )
    return edges.selectExpr("node", "other AS root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return materialize(
        edges.filter("node != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
