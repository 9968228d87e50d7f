"""Connected components of similar sets that share a bucket, without enumerating all pairs.

Each set is first compared with a single pivot: of its buckets' minimum nodes, the one with the
highest estimated similarity. This connects a near-duplicate cluster of any size in linear time.
Only buckets that still span multiple components remain unresolved. Their sets are partitioned
into blocks, and each pair of blocks sharing such a bucket is compared in memory by one task,
which returns only the edges that merge components. Bucket sizes are not capped, and every edge
is verified against the full sets.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    col,
    greatest,
    least,
    pmod,
    struct,
    when,
    xxhash64,
)

from adtally.llm.arrays import Ragged, lengths_to_offsets
from adtally.llm.document_sets import SKETCH_TYPE, DocumentSets
from adtally.llm.graph import components, with_root
from adtally.operators.lookup import broadcast_if_small
from adtally.scratch import materialize

BLOCK_ELEMENTS = 1 << 20
# Fixed overhead added to each set's element count, which bounds the number of sets per block.
_SET_WEIGHT = 256


@dataclass(frozen=True)
class LinkRule:
    """Similarity criteria for linking two sets.

    Attributes:
        threshold: Minimum Jaccard similarity of the full sets.
        estimate: Cheap similarity estimator that takes the sketches and sizes of both sets.
        floor: Minimum estimate required for a pair to be compared exactly.
    """

    threshold: float
    estimate: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    floor: float

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def holds(self, overlap, total_size):
        """Check the Jaccard threshold using integer arithmetic on columns or arrays."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return overlap * ratio.denominator >= (total_size - overlap) * ratio.numerator


def _sketch_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_binary(sketches, SKETCH_TYPE).to_matrix()


def _group_by_key(keys: np.ndarray, values: np.ndarray, num_keys: int) -> Ragged:
    return Ragged(
        values[np.argsort(keys)],
        lengths_to_offsets(np.bincount(keys, minlength=num_keys)),
    )


class _IntersectionIndex:
    """Inverted index for exact intersection sizes, storing each set's delta from the majority set.

    Two sets differ on exactly the elements that appear in only one of their deltas, and
    near-duplicates have small deltas.
    """

    def __init__(self, sets: Ragged) -> None:
        _, elements, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        set_ids = sets.owners()
        majority = np.flatnonzero(2 * counts > len(sets))
        in_majority = 2 * counts[elements] > len(sets)
        is_missing = np.ones((len(sets), len(majority)), bool)
        is_missing[
            set_ids[in_majority], np.searchsorted(majority, elements[in_majority])
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~in_majority], missing_rows])
        elements = np.concatenate([elements[~in_majority], majority[missing_cols]])
        self._quirks = _group_by_key(set_ids, elements, len(sets))
        self._holders = _group_by_key(elements, set_ids, len(counts))
        self._plain = sets.lengths - self._quirks.lengths

    def shared(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``row`` with each set in ``other_rows``."""
        set_ids = self._holders.take(self._quirks[row]).values
        delta_overlaps = np.bincount(set_ids, minlength=len(self._plain))
        return (self._plain[row] + self._plain[other_rows]) // 2 + delta_overlaps[
            other_rows
        ]


def _link_within_tile(tile: pa.Table, rule: LinkRule) -> pa.Table:
    """Return the edges that merge components across two blocks, or within a single block."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    blocks = tile["block"].to_numpy()
    sizes = tile["size"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    sketches = _sketch_matrix(tile["sketch"])
    second_block_start = np.searchsorted(blocks, blocks[-1])
    index, edges = None, []
    for row in range(second_block_start or len(tile)):
        start = max(row + 1, second_block_start)
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        estimates = rule.estimate(
            sketches[row], sketches[candidates], sizes[row], sizes[candidates]
        )
        candidates = candidates[estimates >= rule.floor]
        if len(candidates):
            index = index or _IntersectionIndex(Ragged.from_lists(tile["elements"]))
            is_similar = rule.holds(
                index.shared(row, candidates), sizes[row] + sizes[candidates]
            )
            matched_labels = np.unique(labels[candidates[is_similar]])
            edges += [(labels[row], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[row]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def _link_to_pivots(entries: DataFrame, sets: DataFrame, rule: LinkRule) -> DataFrame:
    """Link each node to its best pivot by estimated similarity, if the pair meets the threshold."""

    @arrow_udf("double")
    def estimate(
        sketch: pa.Array, other_sketch: pa.Array, size: pa.Array, other_size: pa.Array
    ) -> pa.Array:
        sketches = _sketch_matrix(sketch), _sketch_matrix(other_sketch)
        return pa.array(
            rule.estimate(*sketches, size.to_numpy(), other_size.to_numpy())
        )

    other_sets = sets.toDF("other", "other_size", "other_sketch", "other_elements")
    pairs = (
        entries.filter("node != pivot")
        .select("node", col("pivot").alias("other"))
        .distinct()
    )
    best_pairs = (
        pairs.join(other_sets, "other")
        .join(sets, "node")
        .withColumn("guess", estimate("sketch", "other_sketch", "size", "other_size"))
        .groupBy("node")
        .agg(F.max(struct("guess", "other")).alias("best"))
        .filter(col("best.guess") >= rule.floor)
        .select("node", "best.other")
    )
    overlap = F.size(array_intersect("elements", "other_elements")).cast("long")
    return (
        best_pairs.join(sets, "node")
        .join(other_sets, "other")
        .filter(rule.holds(overlap, col("size") + col("other_size")))
    )


def _assign_blocks(
    entries: DataFrame, sets: DataFrame, block_elements: int
) -> DataFrame:
    """Assign each node in an unresolved bucket to a ``family`` and a ``block`` within it.

    A component large enough to fill a block is its own family and needs no internal comparisons.
    Smaller components connected through unresolved buckets form one ``mixed`` family.
    """
    label_roots = components(
        entries.selectExpr("label AS node", "least_label AS other").distinct()
    )
    nodes = (
        entries.select("node", "label")
        .distinct()
        .join(sets.select("node", "size"), "node")
    )
    weights = nodes.groupBy("label").agg(
        F.sum(col("size") + _SET_WEIGHT).alias("weight")
    )
    is_mixed = col("weight") < block_elements
    family_root = when(is_mixed, col("chain")).otherwise(col("label"))
    family = struct(is_mixed.alias("mixed"), family_root.alias("head"))
    labels = materialize(
        with_root(weights, label_roots, "label", "chain").withColumn("family", family)
    )
    block_counts = labels.groupBy("family").agg(
        ceil(F.sum("weight") / block_elements).alias("parts")
    )
    block_id = xxhash64("family", pmod(xxhash64("node"), col("parts")))
    return materialize(
        nodes.join(labels.join(materialize(block_counts), "family"), "label").select(
            "node", "label", "family", block_id.alias("block")
        )
    )


def _pair_nodes_with_blocks(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each node with its own block and every other block with a candidate from its buckets."""
    assigned_entries = entries.select("bucket", "node").join(blocks, "node")
    bucket_blocks = materialize(
        assigned_entries.select("bucket", "family", "block").distinct()
    )
    targets = (
        bucket_blocks.select("bucket", "family")
        .distinct()
        .join(bucket_blocks.toDF("bucket", "host_family", "host"), "bucket")
        .filter(col("family.mixed") | (col("family") != col("host_family")))
    )
    cross_block_pairs = assigned_entries.join(targets, ["bucket", "family"]).filter(
        "host != block"
    )
    columns = ["node", "label", "block"]
    return (
        cross_block_pairs.select(*columns, "host")
        .distinct()
        .union(blocks.select(*columns, "block"))
    )


def link_within_buckets(
    corpus: DocumentSets,
    entries: DataFrame,
    rule: LinkRule,
    block_elements: int = BLOCK_ELEMENTS,
) -> DataFrame:
    """Link similar nodes that share a bucket and return the connected ``components``.

    Args:
        entries: Bucket memberships as (``node``, ``bucket``) rows.
        block_elements: Approximate number of set elements per block. Each task loads two blocks.
    """
    node_ranges = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    pivots = materialize(node_ranges.filter("pivot != last").drop("last"))
    candidate_entries = materialize(entries.join(broadcast_if_small(pivots), "bucket"))
    sets = corpus.with_elements(candidate_entries)
    initial_roots = components(_link_to_pivots(candidate_entries, sets, rule))

    labelled_entries = with_root(
        candidate_entries.drop("pivot"), initial_roots, "node", "label"
    )
    unresolved_buckets = materialize(
        labelled_entries.groupBy("bucket")
        .agg(F.min("label").alias("least_label"), F.max("label").alias("last"))
        .filter("least_label != last")
        .drop("last")
    )
    if unresolved_buckets.isEmpty():
        return initial_roots
    unresolved_entries = materialize(
        labelled_entries.join(unresolved_buckets, "bucket")
    )
    block_edges = (
        _pair_nodes_with_blocks(
            unresolved_entries, _assign_blocks(unresolved_entries, sets, block_elements)
        )
        .join(sets, "node")
        .withColumns({"low": least("block", "host"), "high": greatest("block", "host")})
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _link_within_tile(tile, rule), "node long, other long"
        )
    )
    return components(block_edges.union(initial_roots))
