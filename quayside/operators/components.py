"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size and not with its diameter, and the number of edges
never grows. Each step is an aggregation and a join, so a node's adjacency list is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from quayside.operators.joins import lookup_join
from quayside.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component."""
    left, right = edges.columns
    directed_edges = edges.select(
        greatest(left, right).alias("node"), least(left, right).alias("root")
    )
    links = materialize(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (end, points_down)"
    )
    violations = (
        endpoints.groupBy("end")
        .agg(expr("bool_or(points_down) AND count(*) > 1 AS tangled"))
        .filter("tangled")
    )
    return violations.isEmpty()


def _min_smaller_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_smaller_neighbour(links).withColumnRenamed("node", "root")
    return (
        lookup_join(links, min_neighbours, ["root"])
        .selectExpr("node", "coalesce(least, root) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(links, _min_smaller_neighbour(links), ["node"])
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()
