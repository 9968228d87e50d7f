"""Remove repeated passages using a prefix-partitioned suffix tree.

As in ERA (Mansour et al., 2011), the word-level suffix tree is never built in full. Prefixes with
oversized subtrees are extended until the subtrees are small, and the subtrees are partitioned
into task-sized groups. Each task represents its subtrees as sorted leaves plus a longest common
prefix (LCP) array. An internal node at depth ``min_words`` is a repeat, and all of its leaves
except the earliest are duplicates. Deeper nodes add no new leaves, so paths are truncated at that
depth; occurrences at adjacent start positions are merged into maximal repeats.

A path is encoded as one hash byte per word, followed by a 64-bit hash of all its words.
Suffixes that ``repeat_screen`` proves to diverge before that depth are pruned from the tree.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, struct, when

from adtally.llm.arrays import Ragged, lengths_to_offsets, mix64, concat_ranges
from adtally.llm.batches import slice_batches, iter_slices, to_struct_array
from adtally.llm.exchange import (
    PACKED_RECORDS_SCHEMA,
    concatenate,
    compute_num_groups,
    pack_records,
    build_records,
)
from adtally.llm.repeat_screen import find_repeat_candidates
from adtally.llm.spans import (
    POSITION_FIELDS,
    document_key,
    group_spans_by_document,
    read_spans,
    pack_spans,
    with_spans,
)
from adtally.llm.words import Words, ngram_hashes
from adtally.scratch import materialize

_HASH_BYTES = 8
# Maximum subtree size as a fraction of a group, so that randomly assigned groups stay balanced.
_SUBTREE_SHARE = 1 / 16
# Number of paths sampled per maximum-size subtree when estimating subtree sizes.
_SAMPLES_PER_SUBTREE = 16
_MOST_CROWDED_PREFIXES = 1 << 22


def _leaf_dtype(depth: int) -> np.dtype:
    return np.dtype([("path", "u1", (depth + _HASH_BYTES,)), *POSITION_FIELDS])


def _extract_passages(texts: DataFrame, candidates: DataFrame, depth: int) -> DataFrame:
    """Extract the text covering the first ``depth`` words of the suffixes in each candidate span."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            rows, starts, ends = read_spans(batch["spans"])
            byte_starts = words.starts[words.bounds[rows] + starts]
            lengths = words.ends[words.bounds[rows] + ends + depth - 2] - byte_starts
            text = Ragged(
                words.texts.values[concat_ranges(byte_starts, lengths)],
                lengths_to_offsets(lengths),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "text_hash": batch["text_hash"].take(rows),
                    "start": starts,
                    "suffixes": ends - starts,
                    "text": text.to_binary(),
                }
            )

    schema = "doc_id long, text_hash int, start int, suffixes int, text binary"
    return materialize(
        with_spans(texts, candidates, "inner").mapInArrow(extract, schema)
    )


def _build_leaves(passages: pa.RecordBatch, depth: int) -> np.ndarray:
    words = Words.of(passages["text"]).hashes()
    counts = passages["suffixes"].to_numpy()
    starts = concat_ranges(words.bounds[:-1], counts)
    symbols = np.lib.stride_tricks.sliding_window_view(
        words.values.astype(np.uint8), depth
    )
    hashes = ngram_hashes(words.values, depth)[starts]
    return build_records(
        _leaf_dtype(depth),
        path=np.hstack(
            [symbols[starts], hashes.view(np.uint8).reshape(-1, _HASH_BYTES)]
        ),
        doc_id=np.repeat(passages["doc_id"].to_numpy(), counts),
        text_hash=np.repeat(passages["text_hash"].to_numpy(), counts),
        start=concat_ranges(passages["start"].to_numpy(), counts),
    )


def build_subtrees(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves sorted by path, and each leaf's LCP length with its predecessor."""
    width = leaves["path"].shape[1]
    sort_keys = np.ascontiguousarray(leaves["path"]).view(f"S{width}").ravel()
    leaves = leaves.take(np.argsort(sort_keys, kind="stable"))
    mismatches = np.ones((len(leaves), width + 1), bool)
    mismatches[1:, :width] = leaves["path"][1:] != leaves["path"][:-1]
    return leaves, mismatches.argmax(axis=1)


def _split_deep_nodes(leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split leaves into the earliest occurrence of each full path and its later duplicates."""
    leaves, lcp_lengths = build_subtrees(leaves)
    is_node_start = lcp_lengths < leaves["path"].shape[1]
    node_starts = np.flatnonzero(is_node_start)
    node_ids = np.cumsum(is_node_start) - 1
    earliest = leaves.take(node_starts)
    is_earliest = np.ones(len(leaves), bool)
    for field, dtype in POSITION_FIELDS:
        candidates = np.where(is_earliest, leaves[field], np.iinfo(dtype).max)
        earliest[field] = min_values = np.minimum.reduceat(candidates, node_starts)
        is_earliest &= candidates == min_values[node_ids]
    return earliest, leaves.compress(~is_earliest)


def _extend_prefix_hashes(prefixes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mix64(prefixes + symbols + np.uint64(1))


def _find_skewed_prefixes(
    passages: DataFrame, depth: int, largest: float
) -> np.ndarray | None:
    """Return the hashes of prefixes shared by more than ``largest`` distinct paths.

    These only affect partitioning, so counts are estimated from a hash-based sample of paths.
    If there are too many to broadcast, return None, meaning every prefix is treated as skewed.
    """
    stride = max(1, int(largest / _SAMPLES_PER_SUBTREE))

    def sample_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            paths = _build_leaves(batch, depth)["path"]
            hashes = np.ascontiguousarray(paths[:, depth:]).view(np.uint64).ravel()
            paths = paths[mix64(hashes) % stride == 0]
            prefixes = np.zeros((len(paths), paths.shape[1] + 1), np.uint64)
            for length, symbols in enumerate(paths.T):
                prefixes[:, length + 1] = _extend_prefix_hashes(
                    prefixes[:, length], symbols
                )
            yield pa.record_batch(
                {"path": Ragged.from_matrix(prefixes.view(np.int64)).to_lists()}
            )

    skewed_prefixes = materialize(
        passages.mapInArrow(sample_paths, "path array<long>")
        .distinct()
        .select(explode("path").alias("prefix"))
        .groupBy("prefix")
        .count()
        .filter(col("count") * stride > max(largest, 1))
    )
    if skewed_prefixes.count() > _MOST_CROWDED_PREFIXES:
        return None
    return np.sort(skewed_prefixes.toArrow()["prefix"].to_numpy().view(np.uint64))


def subtree_prefixes(paths: np.ndarray, skewed: np.ndarray | None) -> np.ndarray:
    """Return the hash of each path's shortest prefix that is not in ``skewed``."""
    prefixes = np.zeros(len(paths), np.uint64)
    if skewed is None:
        return reduce(_extend_prefix_hashes, paths.T, prefixes)
    pending = np.arange(len(paths) if len(skewed) else 0)
    for symbols in paths.T:
        prefixes[pending] = extended = _extend_prefix_hashes(
            prefixes[pending], symbols[pending]
        )
        pending = pending[
            skewed.take(np.searchsorted(skewed, extended), mode="clip") == extended
        ]
    return prefixes


def _find_later_occurrences(
    passages: DataFrame, depth: int, group_suffixes: int
) -> DataFrame:
    spark = passages.sparkSession
    num_suffixes = passages.agg(F.sum("suffixes")).first()[0] or 0
    num_groups = compute_num_groups(spark, num_suffixes, group_suffixes)
    skewed_prefixes = spark.sparkContext.broadcast(
        _find_skewed_prefixes(
            passages, depth, num_suffixes / num_groups * _SUBTREE_SHARE
        )
    )
    leaf_dtype = _leaf_dtype(depth)

    def partition_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            earliest, duplicates = _split_deep_nodes(_build_leaves(batch, depth))
            packed_leaves = pack_records(
                earliest,
                subtree_prefixes(earliest["path"], skewed_prefixes.value),
                num_groups,
            )
            packed_spans = pack_spans(
                duplicates, duplicates["start"] + depth, num_groups
            )
            for is_resolved, packed in ((False, packed_leaves), (True, packed_spans)):
                yield packed.append_column(
                    "settled", pa.repeat(is_resolved, len(packed))
                )

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = np.zeros(0, leaf_dtype)
        for batch in batches:
            is_resolved = batch["settled"].to_numpy(zero_copy_only=False)
            yield batch.filter(is_resolved).drop_columns("settled")
            new_leaves = Ragged.from_binary(
                batch["records"].filter(~is_resolved), leaf_dtype
            ).values
            earliest, duplicates = _split_deep_nodes(
                concatenate([earliest, new_leaves], leaf_dtype)
            )
            yield pack_spans(duplicates, duplicates["start"] + depth, num_groups)

    # Repeats within a slice are deduplicated map-side, and each task keeps only one leaf per path,
    # so even a passage shared by a third of all documents causes no skew.
    grouped_records = passages.mapInArrow(
        partition_leaves, f"{PACKED_RECORDS_SCHEMA}, settled boolean"
    )
    return group_spans_by_document(
        grouped_records.repartitionById(num_groups, "group").mapInArrow(
            merge_leaves, PACKED_RECORDS_SCHEMA
        ),
        num_groups,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove each word span and its trailing whitespace (also leading, if it ends the text)."""
    words = Words.of(texts)
    data = words.texts
    rows, starts, ends = read_spans(spans)
    removed_counts = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    starts = starts + words.bounds[rows]
    ends = ends + words.bounds[rows]
    is_at_end = ends == words.bounds[rows + 1]
    prev_word_ends = np.where(
        starts > words.bounds[rows], words.ends[starts - 1], data.bounds[rows]
    )
    byte_starts = np.where(is_at_end, prev_word_ends, words.starts[starts])
    byte_ends = np.where(
        is_at_end, data.bounds[rows + 1], words.starts.take(ends, mode="clip")
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), data.bounds[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    lengths = data.lengths - np.bincount(
        rows, byte_ends - byte_starts, len(texts)
    ).astype(np.int64)
    return to_struct_array(
        text=Ragged(data.values[keep_mask], lengths_to_offsets(lengths))
        .to_binary()
        .view(pa.string()),
        n_words=np.diff(words.bounds),
        n_removed=removed_counts,
    )


def remove_repeats(
    documents: DataFrame, min_words: int = 20, group_suffixes: int = 1_000_000
) -> DataFrame:
    """Remove every word covered by a ``min_words``-word window that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start position. Words are compared without
    normalization, and all windows are evaluated against the original input, whatever its length.
    Whitespace between the remaining words is preserved, and null, empty or short texts are
    unchanged. Null ids sort last. Rows with the same id and text are treated as one document and
    get the same result; different texts that share an id are ordered by hash. Empty input gives
    empty output.

    Args:
        group_suffixes: Approximate number of suffixes per task.

    Returns:
        One row per input row, with ``document`` (the input row, nested in a struct to avoid
        column name collisions), the remaining ``text``, the original ``n_words``, ``n_removed``
        and ``spans`` (flattened ``[start, end)`` word offsets of the removed passages).
    """
    texts = documents.select(*document_key(), "text")
    passages = _extract_passages(
        texts, find_repeat_candidates(texts, min_words, group_suffixes), min_words
    )
    repeats = _find_later_occurrences(passages, min_words, group_suffixes)

    @arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for text, spans in batches:
            for row_slice in iter_slices(text):
                yield _remove_spans(text[row_slice], spans[row_slice])

    # Prevent predicate pushdown: a filter on the result would otherwise run the UDF twice per text.
    nondeterministic_udf = remove_spans_udf.asNondeterministic()
    keyed_documents = documents.select(*document_key(), struct("*").alias("document"))
    return (
        with_spans(keyed_documents, repeats, "left")
        .withColumn("cut", nondeterministic_udf("document.text", "spans"))
        .select(
            "document",
            when(col("document.text").isNotNull(), col("cut.text")).alias("text"),
            "cut.n_words",
            "cut.n_removed",
            coalesce("spans", array().cast("array<int>")).alias("spans"),
        )
    )


def deduplicate_passages(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Deduplicate passages in ``text`` with ``remove_repeats``, preserving the other columns.

    ``n_chars``, if present, is recomputed for modified texts. Documents that have all their words
    removed are dropped.
    """
    is_modified = col("n_removed") > 0
    updated_columns = {"text": col("text"), "n_chars": F.length("text")}

    def build_output_column(name: str) -> Column:
        value = col("document").getField(name)
        if name in updated_columns:
            value = when(is_modified, updated_columns[name]).otherwise(value)
        return value.alias(name)

    deduplicated = remove_repeats(documents, min_words).filter(
        ~is_modified | (col("text") != "")
    )
    return deduplicated.select(*map(build_output_column, documents.columns))
