"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length, so it has at most one partial piece.
Pieces are hashed into groups, and each group is packed independently. Every group samples the
corpus's length distribution, so the result is nearly as efficient as a single global packing.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from adtally.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from adtally.llm.batches import slice_batches
from adtally.llm.subwords import SubwordEncoder, select_id_and_sanitized_text
from adtally.session import ensure_min_parallelism

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length to the first bin it fits in; return the bin indices and offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum remaining
    capacity in its subtree, so both finding and updating a bin take logarithmic time.
    """
    num_leaves = 1 << len(lengths).bit_length()
    remaining = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - remaining[node])
        remaining[node] -= length
        while node > 1:
            node //= 2
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return bins, offsets


def _split_into_pieces(
    doc_ids: pa.Array, tokens: Ragged, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-tokens.lengths // capacity)
    doc_indices = np.repeat(np.arange(len(tokens)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(tokens.lengths[doc_indices] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": tokens.lengths[doc_indices],
            "ids": Ragged(tokens.values, lengths_to_offsets(lengths)).to_binary(),
        }
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    docs_per_group: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most ``capacity`` tokens.

    A null or empty text yields only the EOS token, and a long text fills whole sequences first.
    Every row is packed, even with a null or duplicate ``doc_id``. Ties on piece length are broken
    by ``doc_id`` and ``start``. Other columns are ignored, and empty input produces empty output.

    Args:
        eos_id: The token id appended to each document.
        docs_per_group: The average number of documents packed together.

    Returns:
        One row per piece: ``doc_id``, ``start`` and ``length`` within the document's
        ``doc_tokens`` tokens, the piece's ``ids`` as little-endian unsigned 32-bit integers, and
        its ``sequence_id`` and ``offset``. Sequence ids are distinct but not consecutive.
    """
    encoder = SubwordEncoder(documents.sparkSession, tokenizer_file, eos_id)
    token_dtype = encoder.dtype
    num_groups = max(1, math.ceil(documents.count() / docs_per_group))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _split_into_pieces(
                batch["doc_id"], encoder.encode(batch["text"]), capacity
            )

    def pack_group(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        tiebreakers = [
            (column, "ascending") for column in ("doc_id", "start", "doc_tokens", "ids")
        ]
        pieces = pieces.sort_by([("length", "descending"), *tiebreakers])
        bins, offsets = first_fit(pieces["length"].to_numpy().tolist(), capacity)
        ids = Ragged.from_binary(pieces["ids"], token_dtype)
        return (
            pieces.drop_columns(["ids", "group"])
            .append_column(
                "ids", Ragged(ids.values.astype("<u4"), ids.bounds).to_binary()
            )
            .append_column(
                "sequence_id", pa.array(np.array(bins) * num_groups + key[0].as_py())
            )
            .append_column("offset", pa.array(offsets, pa.int64()))
        )

    piece_hash = xxhash64(lit(seed), "doc_id", "start", "doc_tokens")
    return (
        ensure_min_parallelism(select_id_and_sanitized_text(documents))
        .mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
        .withColumn("group", pmod(piece_hash, lit(num_groups)))
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into padded sequences.

    Returns:
        ``sequence_id``, its ``ids`` padded to ``capacity``, and the ``piece_lengths`` that a
        trainer can use to mask attention across documents.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(4, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated, 4 * capacity, padding).alias("ids"),
            col("pieces.length").alias("piece_lengths"),
        )
    )
