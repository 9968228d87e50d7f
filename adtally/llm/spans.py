"""Utilities to merge word spans, group them by document and join them to document text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from adtally.llm.arrays import Ragged, mix64, mark_run_starts
from adtally.llm.exchange import concatenate, pack_records, build_records, reduce_groups
from adtally.operators.lookup import broadcast_if_small
from adtally.scratch import materialize

# Documents are keyed by id and text hash. The hash distinguishes rows that share an id.
POSITION_FIELDS = [("doc_id", "<i8"), ("text_hash", "<i4"), ("start", "<i4")]
SPAN_DTYPE = np.dtype([*POSITION_FIELDS, ("end", "<i4")])
_NULL_ID = np.iinfo(np.int64).max


def document_key() -> list[Column]:
    """Return the ``doc_id`` and ``text_hash`` key columns. Null ids map to the maximum int64."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID)).alias("doc_id"),
        F.hash("text").alias("text_hash"),
    ]


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans by document and start position, and merge overlapping or adjacent spans."""
    secondary_key = spans["text_hash"].astype(np.int64) << 32 | spans["start"]
    spans = spans.take(np.lexsort((secondary_key, spans["doc_id"])))
    doc_offsets = np.cumsum(mark_run_starts(spans["doc_id"], spans["text_hash"])) << 32
    running_max_end = np.maximum.accumulate(spans["end"] + doc_offsets)
    is_first = np.ones(len(spans), bool)
    is_first[1:] = (spans["start"] + doc_offsets)[1:] > running_max_end[:-1]
    merged = spans.compress(is_first)
    merged["end"] = (running_max_end - doc_offsets)[np.roll(is_first, -1)]
    return merged


def pack_spans(
    positions: np.ndarray, ends: np.ndarray, num_groups: int
) -> pa.RecordBatch:
    """Merge the spans from ``positions`` to ``ends`` and pack them for a shuffle by document."""
    fields = {name: positions[name] for name, _ in POSITION_FIELDS}
    spans = merge_spans(build_records(SPAN_DTYPE, **fields, end=ends))
    return pack_records(
        spans, mix64((spans["doc_id"] ^ spans["text_hash"]).view(np.uint64)), num_groups
    )


def group_spans_by_document(packed_spans: DataFrame, num_groups: int) -> DataFrame:
    """Aggregate packed spans to one row per document, with ``spans`` as [start, end, start, ...]."""

    def aggregate_spans(chunks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        spans = merge_spans(concatenate(chunks, SPAN_DTYPE))
        doc_starts = np.flatnonzero(
            mark_run_starts(spans["doc_id"], spans["text_hash"])
        )
        endpoints = np.column_stack([spans["start"], spans["end"]]).ravel()
        yield pa.record_batch(
            {
                "doc_id": spans["doc_id"][doc_starts],
                "text_hash": spans["text_hash"][doc_starts],
                "spans": Ragged(
                    endpoints, 2 * np.append(doc_starts, len(spans))
                ).to_lists(),
            }
        )

    schema = "doc_id long, text_hash int, spans array<int>"
    return materialize(
        reduce_groups(packed_spans, num_groups, SPAN_DTYPE, aggregate_spans, schema)
    )


def with_spans(documents: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join spans on the document key, broadcasting them if small to avoid shuffling the text."""
    return documents.join(broadcast_if_small(spans), ["doc_id", "text_hash"], how)


def read_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a ``spans`` column."""
    endpoints = Ragged.from_lists(spans)
    return endpoints.owners()[::2], endpoints.values[::2], endpoints.values[1::2]
