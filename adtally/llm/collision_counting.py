"""Near-duplicate embedding detection by collision counting (QALSH, Huang et al., 2015).

Unit vectors are sorted along many random projections. A vector collides with those inside a
window centred on its projected value. Similar vectors collide on most projections and unrelated
ones on few, so cosine similarity is only computed for pairs with enough collisions.

Windows are wide, so counting over a whole corpus would take quadratic time. Vectors are
therefore first bucketed by random hyperplane LSH in several hash tables (``deal``), and
collisions are counted per bucket (``cell``). The number of tables and the collision threshold
are derived from the target recall. Large buckets are split into blocks, and each block pair is
compared in one task. Tasks return neighbour counts and spanning star edges, never all pairs.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from adtally.llm.arrays import Ragged
from adtally.llm.batches import map_slices
from adtally.llm.graph import components, union_components, with_root
from adtally.scratch import materialize

# Window radius, as a multiple of the distance between two unit vectors at the threshold.
_WINDOW_RADIUS_FACTOR = 1.6
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class SearchPlan:
    """LSH parameters for a similarity search.

    Attributes:
        lines: The number of projections on which collisions are counted.
        reach: The radius of the collision window.
        min_collisions: The minimum collision count for a pair to be verified.
        deals: The number of hash tables.
        cell_bits: The number of sign bits in a bucket id.
    """

    threshold: float
    lines: int
    reach: float
    min_collisions: int
    deals: int
    cell_bits: int
    seed: int

    @classmethod
    def calibrate(
        cls,
        threshold: float,
        recall: float,
        num_projections: int,
        num_buckets: float,
        seed: int,
    ) -> Self:
        """Build a plan that splits the false negative budget evenly over bucketing and counting."""
        if not (-1 < threshold < 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie between -1 and 1, the recall between 0 and 1"
            )
        max_miss_rate = (1 - recall) / 2
        p_collide = math.erf(_WINDOW_RADIUS_FACTOR / math.sqrt(2))
        collision_pmf = [
            math.comb(num_projections, k)
            * p_collide**k
            * (1 - p_collide) ** (num_projections - k)
            for k in range(num_projections + 1)
        ]
        min_collisions = int(
            np.searchsorted(np.cumsum(collision_pmf), max_miss_rate, side="right")
        )
        bucket_bits = math.ceil(math.log2(max(num_buckets, 1)))
        p_bucket_miss = 1 - (1 - math.acos(threshold) / math.pi) ** bucket_bits
        num_tables = math.ceil(
            math.log(max_miss_rate) / math.log(max(p_bucket_miss, max_miss_rate))
        )
        radius = _WINDOW_RADIUS_FACTOR * math.sqrt(2 - 2 * threshold)
        return cls(
            threshold,
            num_projections,
            radius,
            min_collisions,
            num_tables,
            bucket_bits,
            seed,
        )

    def _directions(self, stream_id: int, count: int, dimensions: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (count, dimensions)
        )

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project unit vectors onto random directions, returning one row per projection."""
        return self._directions(0, self.lines, unit_vectors.shape[1]) @ unit_vectors.T

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each hash table."""
        signs = (
            vectors
            @ self._directions(1, self.deals * self.cell_bits, vectors.shape[1]).T
            > 0
        )
        signs = signs.reshape(len(vectors), self.deals, self.cell_bits)
        return signs @ (1 << np.arange(self.cell_bits))


def _rescale_vectors(vectors: Ragged) -> np.ndarray:
    """Scale by powers of two to avoid overflow or underflow when squaring, preserving cosines."""
    matrix = vectors.to_matrix().astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


class _ProjectionIndex:
    """Index of vector ranks and query windows along each projection.

    Ranks are quantized to one byte. This can only widen a window, so no collision is missed.
    """

    def __init__(self, targets: np.ndarray, queries: np.ndarray, radius: float) -> None:
        bin_edges = np.sort(targets, axis=1)[
            :, np.arange(1, 256) * targets.shape[1] // 256
        ]
        self._ranks = np.empty(targets.shape, np.uint8)
        self._firsts, ends = np.empty((2, *queries.shape), np.uint8)
        for i, (target_order, query_order) in enumerate(
            zip(targets.argsort(), queries.argsort())
        ):
            self._ranks[i, target_order] = np.searchsorted(
                bin_edges[i], targets[i, target_order]
            )
            window = queries[i, query_order] + [[-radius], [radius]]
            self._firsts[i, query_order], ends[i, query_order] = np.searchsorted(
                bin_edges[i], window
            )
        self._widths = ends - self._firsts

    def collisions(self, query_slice: slice, target_slice: slice) -> np.ndarray:
        """Count the projections on which each query-target pair in the given slices collides."""
        ranks = self._ranks[:, target_slice]
        starts = self._firsts[:, query_slice, None]
        widths = self._widths[:, query_slice, None]
        offsets = np.empty((starts.shape[1], ranks.shape[1]), np.uint8)
        in_window = np.empty(offsets.shape, bool)
        counts = np.zeros(offsets.shape, np.min_scalar_type(len(ranks)))
        # A small ufunc buffer lets NumPy iterate over whole rows instead of copying them.
        with np.errstate():
            np.setbufsize(16)
            for rank, start, width in zip(ranks, starts, widths):
                # Unsigned subtraction wraps, so ranks below the window start exceed its width.
                np.less_equal(
                    np.subtract(rank, start, out=offsets), width, out=in_window
                )
                counts += in_window.view(np.uint8)
        return counts


def _search_tile(tile: pa.Table, plan: SearchPlan) -> pa.Table:
    """Match vectors within a block or across two, skipping pairs seen in earlier hash tables."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    table_index, low_block, high_block = (
        tile[name][0].as_py() for name in ("deal", "low", "high")
    )
    num_queries, target_start = np.searchsorted(
        tile["block"].to_numpy(), [low_block + 1, high_block]
    )
    earlier_buckets = Ragged.from_lists(tile["cells"]).to_matrix().T[:table_index]
    vectors = _rescale_vectors(Ragged.from_lists(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    projections = plan.project(vectors / norms[:, None])
    index = _ProjectionIndex(
        projections[:, target_start:], projections[:, :num_queries], plan.reach
    )
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, num_queries, _QUERY_BATCH_SIZE):
        num_skipped = start if low_block == high_block else 0
        counts = index.collisions(
            slice(start, start + _QUERY_BATCH_SIZE), slice(num_skipped, None)
        )
        candidates = counts >= plan.min_collisions
        if low_block == high_block:
            candidates[np.tril_indices(len(candidates))] = False
        rows = np.flatnonzero(candidates.any(axis=1))
        cols = np.flatnonzero(candidates.any(axis=0))
        is_match = candidates[np.ix_(rows, cols)]
        rows = rows + start
        cols = cols + target_start + num_skipped
        for buckets in earlier_buckets:
            is_match &= buckets[rows, None] != buckets[cols]
        similarities = (
            vectors[rows] @ vectors[cols].T / np.outer(norms[rows], norms[cols])
        )
        is_match &= similarities >= plan.threshold
        degrees[rows] += is_match @ copy_counts[cols]
        degrees[cols] += copy_counts[rows] @ is_match
        src, dst = np.nonzero(is_match & (roots[rows, None] != roots[cols]))
        union_components(roots, rows[src], cols[dst])
    return pa.table({"node": nodes, "other": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other input."""
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    hashes = (xxhash64(lit(salt), vector).alias(salt) for salt in ("high", "low"))
    return when(is_finite & exists(vector, lambda value: value != 0), struct(*hashes))


def _find_similar_pairs(
    distinct_df: DataFrame, plan: SearchPlan, block_vectors: int
) -> DataFrame:
    def assign_buckets(column: pa.Array) -> pa.Array:
        vectors = Ragged.from_lists(column)
        buckets = np.zeros((len(vectors), plan.deals), np.int64)
        for length in np.unique(vectors.lengths):
            rows = np.flatnonzero(vectors.lengths == length)
            buckets[rows] = plan.cells(_rescale_vectors(vectors.take(rows)))
        return Ragged.from_matrix(buckets).to_lists()

    buckets = map_slices(col("vector"), assign_buckets, "array<long>")
    bucketed_df = materialize(distinct_df.withColumn("cells", buckets))
    exploded_df = bucketed_df.select("*", posexplode("cells").alias("deal", "cell"))
    bucket_keys = ["deal", "cell", "dimensions"]
    sizes_df = exploded_df.groupBy(*bucket_keys).agg(
        ceil(F.count("*") / block_vectors).alias("blocks")
    )
    return (
        exploded_df.join(materialize(sizes_df), bucket_keys)
        .withColumn("block", pmod(xxhash64("node"), col("blocks")))
        .withColumn("host", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns({"low": least("block", "host"), "high": greatest("block", "host")})
        .groupBy(*bucket_keys, "low", "high")
        .applyInArrow(
            lambda tile: _search_tile(tile, plan), "node long, other long, links long"
        )
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    num_projections: int = 64,
    block_vectors: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors whose double-precision cosine similarity is at least ``threshold``.

    Vectors that are null, empty or zero, or that contain null or non-finite values, match
    nothing. Vectors of different lengths never match each other, and identical valid vectors
    always match. Rows with a null ``vec_id`` are dropped, and duplicate ids resolve to their
    maximum valid vector. Other columns are ignored, and empty input produces empty output.

    Args:
        embeddings: A DataFrame with an integer ``vec_id`` and a numeric array ``embedding``.
        recall: The minimum probability of finding a pair exactly at the threshold. More similar
            pairs have higher recall, and pairs below the threshold never match.
        block_vectors: The target number of vectors per block. Buckets average half this size.

    Returns:
        One row per id: ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (the
        minimum id in its connected component) and ``kept`` (whether ``vec_id`` is that id).
    """
    digest = _hash_vector(col("embedding"))
    valid_embedding = when(digest.isNotNull(), col("embedding"))
    members_df = materialize(
        embeddings.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(valid_embedding).alias("embedding"))
        .withColumn("digest", digest)
    )
    distinct_df = materialize(
        members_df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            first("embedding").alias("vector"),
        )
        .withColumn("dimensions", size("vector"))
    )
    num_buckets = 2 * distinct_df.count() / block_vectors
    plan = SearchPlan.calibrate(threshold, recall, num_projections, num_buckets, seed)
    edges_df = materialize(
        _find_similar_pairs(distinct_df.drop("digest"), plan, block_vectors)
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = distinct_df.select("digest", "node", "copies").join(
        degrees_df, "node", "left"
    )
    nodes_df = with_root(
        nodes_df, components(edges_df.filter("node != other")), "node", "component_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return members_df.join(nodes_df, "digest", "left").select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )
