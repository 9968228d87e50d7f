"""Prefilter that discards word windows that cannot be duplicates, with no false negatives.

Each window is represented by an anchor: the minimum hash of its n-grams, where n is half the
window size, as in winnowing (Schleimer, Wilkerson and Aiken, 2003). Identical windows have the
same anchor and adjacent windows usually share one, so a few records per window length rule out
most of a corpus. The remaining candidates may include false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from adtally.llm.arrays import mix64, concat_ranges, mark_run_starts
from adtally.llm.batches import slice_batches
from adtally.llm.exchange import (
    PACKED_RECORDS_SCHEMA,
    concatenate,
    compute_num_groups,
    pack_records,
    build_records,
    reduce_groups,
)
from adtally.llm.spans import POSITION_FIELDS, group_spans_by_document, pack_spans
from adtally.llm.words import Words, ngram_hashes
from adtally.session import session_settings

# Windows starting in ``[start, end)`` share one occurrence of an anchor.
_ANCHOR_DTYPE = np.dtype(
    [("anchor", "<u8"), ("repeats", "?"), *POSITION_FIELDS, ("end", "<i4")]
)
_BYTES_PER_WORD = 5

# A record's shuffle key depends on the rest of its batch, which may change when a lost task is
# retried on shuffled input. These settings make Spark detect that and rerun all downstream tasks.
_SHUFFLE_CHECKSUM_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def _mark_repeated_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks selecting all duplicated anchors and one occurrence of each distinct anchor."""
    order = np.argsort(anchors)
    run_starts = mark_run_starts(anchors[order])
    is_repeated = np.empty_like(run_starts)
    is_first = np.empty_like(run_starts)
    is_repeated[order], is_first[order] = (
        ~(run_starts & np.roll(run_starts, -1)),
        run_starts,
    )
    return is_repeated, is_first


def _pack_anchors(
    batch: pa.RecordBatch, window_size: int, num_groups: int
) -> pa.RecordBatch:
    words = Words.of(batch["text"]).hashes()
    ngram_size = (window_size + 1) // 2
    ngrams = ngram_hashes(words.values, ngram_size)
    min_hashes = ngrams.copy()
    for offset in range(1, window_size - ngram_size + 1):
        np.minimum(min_hashes[:-offset], ngrams[offset:], out=min_hashes[:-offset])
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.lengths - window_size + 1, 0)
    )
    min_hashes = min_hashes[starts]
    # End each record at the window that starts with its anchor, so its windows are all distinct.
    is_record_start = mark_run_starts(min_hashes, starts - np.arange(len(starts)))
    is_record_start[1:] |= (ngrams[starts] == min_hashes)[:-1]
    record_starts = np.flatnonzero(is_record_start)
    anchors = min_hashes[record_starts]
    rows = np.searchsorted(words.bounds, starts[record_starts], side="right") - 1
    first_windows = starts[record_starts] - words.bounds[rows]
    is_repeated, is_first = _mark_repeated_anchors(anchors)
    records = build_records(
        _ANCHOR_DTYPE,
        anchor=anchors,
        repeats=is_repeated,
        doc_id=batch["doc_id"].to_numpy()[rows],
        text_hash=batch["text_hash"].to_numpy()[rows],
        start=first_windows,
        end=first_windows + np.diff(record_starts, append=len(starts)),
    )
    # Only one record per anchor must reach its group. The rest are known duplicates, so salt them.
    salted_keys = mix64(
        anchors + (records["doc_id"] + (first_windows << 32)).view(np.uint64)
    )
    return pack_records(records, np.where(is_first, anchors, salted_keys), num_groups)


def find_repeat_candidates(
    texts: DataFrame, window_size: int, records_per_group: int
) -> DataFrame:
    """Return each document's spans of start positions for windows that may be duplicated.

    Args:
        texts: DataFrame with ``doc_id``, ``text_hash`` and ``text`` columns.
        records_per_group: Approximate number of anchor records per task.
    """
    [total_bytes] = texts.agg(F.sum(octet_length("text"))).first()
    anchors_per_word = 2 / (window_size // 2 + 2)
    estimated_anchors = (total_bytes or 0) / _BYTES_PER_WORD * anchors_per_word
    num_groups = compute_num_groups(
        texts.sparkSession, estimated_anchors, records_per_group
    )

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _pack_anchors(batch, window_size, num_groups)

    def keep_repeated(chunks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        records = concatenate(chunks, _ANCHOR_DTYPE)
        records = records.compress(
            records["repeats"] | _mark_repeated_anchors(records["anchor"].copy())[0]
        )
        yield pack_spans(records, records["end"], num_groups)

    anchors = texts.mapInArrow(find_anchors, PACKED_RECORDS_SCHEMA)
    with session_settings(texts.sparkSession, _SHUFFLE_CHECKSUM_CONF):
        return group_spans_by_document(
            reduce_groups(anchors, num_groups, _ANCHOR_DTYPE, keep_repeated), num_groups
        )
