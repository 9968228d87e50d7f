"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The iteration count grows logarithmically with path length, and the edge count never
increases. Each step is an aggregation and a join, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from adtally.operators.lookup import join_on
from adtally.scratch import materialize


def _with_min_neighbour(edges: DataFrame, descending_edges: DataFrame) -> DataFrame:
    min_neighbours = descending_edges.groupBy("scope", "node").agg(
        F.min("other").alias("least")
    )
    return join_on(edges, min_neighbours, ["scope", "node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    reversed_edges = edges.select(
        "scope", col("other").alias("node"), col("node").alias("larger")
    )
    return _with_min_neighbour(reversed_edges, edges).select(
        "scope", col("larger").alias("node"), coalesce("least", "node").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return _with_min_neighbour(edges, edges).select(
        "scope", source.alias("node"), col("least").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        "scope", posexplode(array("other", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("scope", "end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("links")
    )
    return degrees.filter("is_upper = 1 AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the root (minimum node) of their connected component.

    Args:
        edges: Undirected edges between ``node`` and ``other``. Each ``scope`` is a separate
            graph.

    Returns:
        ``scope``, ``node`` and ``root`` for every non-root node that has an edge.
    """
    edges = materialize(
        edges.filter(col("node") != col("other"))
        .select(
            "scope",
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges).distinct()).distinct())
    return edges.withColumnRenamed("other", "root")
