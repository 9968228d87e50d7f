"""Helpers for processing documents with NumPy in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from adtally.llm.arrays import lengths_to_offsets, mark_run_starts

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 2 * 1024 * 1024


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(column, lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def iter_slices(array: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice strings, binaries or lists at row boundaries, about every ``target_size`` elements."""
    lengths = (
        pc.list_value_length(array)
        if pa.types.is_list(array.type)
        else pc.binary_length(array)
    )
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(mark_run_starts(starts // target_size)).tolist(),
        len(array),
    ]
    return (slice(*bounds) for bounds in pairwise(boundaries))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices based on the data size of ``column``."""
    for batch in batches:
        for row_slice in iter_slices(batch[column]):
            yield batch[row_slice]


def map_slices(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to each slice of a column in an Arrow UDF that returns ``return_type``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield func(batch[row_slice])

    return arrow_udf(process_batches, return_type)(column)


def map_slices_fused(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Like ``map_slices``, but all such UDFs in a projection run in a single Python worker.

    Results are buffered for a whole batch, so they should be no larger than the input.
    """

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[row_slice]) for row_slice in iter_slices(batch)]
        )

    return arrow_udf(process_batch, return_type)(column)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()
