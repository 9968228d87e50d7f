"""Connected components of the similarity graph produced by near-duplicate detection."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from adtally.operators.components import connected_components
from adtally.scratch import materialize


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each pair of nodes, updating ``roots`` in place to each component's minimum node."""
    while True:
        src, dst = roots[src], roots[dst]
        needs_merge = src != dst
        if not needs_merge.any():
            return
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star graphs that have the same connected components."""
    edge_arrays = [
        np.column_stack([batch["node"], batch["other"]]) for batch in batches
    ]
    if edge_arrays:
        nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        roots = np.arange(len(nodes))
        union_components(roots, *endpoints.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "other": nodes[roots]})


def components(edges_df: DataFrame, task_links: int = 1_000_000) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    Edges between ``node`` and ``other`` are first contracted locally, about ``task_links`` per
    task. Edges found together are co-located, so few distributed iterations remain.
    """
    edges_df = materialize(edges_df.select("node", "other"))
    num_tasks = max(1, math.ceil(edges_df.count() / task_links))
    contracted_df = edges_df.coalesce(num_tasks).mapInArrow(
        _contract_edges, "node long, other long"
    )
    return connected_components(contracted_df.withColumn("scope", lit(0))).drop("scope")


def with_root(
    df: DataFrame, roots_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add each node's root from ``components`` as ``output_col``, defaulting to the node itself."""
    lookup_df = roots_df.select(col("node").alias(node_col), "root")
    return (
        df.join(lookup_df, node_col, "left")
        .withColumn(output_col, coalesce("root", node_col))
        .drop("root")
    )
