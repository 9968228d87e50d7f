"""Shuffle fixed-width NumPy records as packed binary, for data with about one record per word.

Using one Spark row per record would take several times as much space and time.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adtally.llm.arrays import Ragged, mark_run_starts

PACKED_RECORDS_SCHEMA = "group int, records binary"


def compute_num_groups(spark: SparkSession, num_records: float, group_size: int) -> int:
    """Return the group count for ``group_size`` records each, at least one per shuffle partition."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(num_records / group_size),
    )


def pack_records(
    records: np.ndarray, hashes: np.ndarray, num_groups: int
) -> pa.RecordBatch:
    """Partition records by hash and pack each non-empty group into one binary row."""
    group_ids = (hashes % num_groups).astype(np.min_scalar_type(num_groups))
    order = np.argsort(group_ids, kind="stable")
    group_ids = group_ids[order]
    group_starts = np.flatnonzero(mark_run_starts(group_ids))
    packed = Ragged(
        records.take(order), np.append(group_starts, len(order))
    ).to_binary()
    return pa.record_batch(
        {"group": group_ids[group_starts].astype(np.int32), "records": packed}
    )


def reduce_groups(
    packed_df: DataFrame,
    num_groups: int,
    dtype: np.dtype,
    reducer: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
    schema: str = PACKED_RECORDS_SCHEMA,
) -> DataFrame:
    """Shuffle each group to its own partition and stream its records to ``reducer`` in batches."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from reducer(
            Ragged.from_binary(batch["records"], dtype).values for batch in batches
        )

    return packed_df.repartitionById(num_groups, "group").mapInArrow(
        reduce_partition, schema
    )


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from named arrays of equal length."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def concatenate(arrays: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate zero or more record arrays."""
    byte_views = [np.zeros(0, np.uint8), *(array.view(np.uint8) for array in arrays)]
    return np.concatenate(byte_views).view(dtype)
