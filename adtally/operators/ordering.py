"""Global row numbers and running totals, without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    try_divide,
)

from adtally.scratch import checkpoint

# Number of low bits that monotonically_increasing_id() uses for the row index in a partition.
_ROW_INDEX_BITS = 33


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort, add each row's partition ID and index within it, and checkpoint to keep both stable."""
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_place": row_index}
        )
    )


def _compute_partition_offsets(
    df: DataFrame, *aggregates: Column
) -> list[tuple[Column, float]]:
    """For each aggregate, return its total over preceding partitions and its grand total.

    Only one summary row per partition is collected to the driver, regardless of row count.
    """
    summaries = {
        row[0]: row[1:] for row in df.groupBy("_range").agg(*aggregates).collect()
    }
    zeros = (0,) * len(aggregates)
    partition_totals = [
        summaries.get(i, zeros) for i in range(max(summaries, default=0) + 1)
    ]
    prefix_sums = [
        list(accumulate(values, initial=0)) for values in zip(*partition_totals)
    ]
    return [(get(lit(totals[:-1]), "_range"), totals[-1]) for totals in prefix_sums]


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and add a 1-based ``position`` column.

    The result's partitions, and any files written from them, preserve the sort order.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    [(row_offset, _)] = _compute_partition_offsets(sorted_df, count("*"))
    return sorted_df.select(
        *df.columns, (row_offset + col("_place") + 1).alias("position")
    )


def with_cumulative_share(
    df: DataFrame, order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Add ``position`` and the cumulative share of total ``weight``, including the current row."""
    sorted_df = _range_partition_and_sort(df, order_by)
    (row_offset, _), (weight_offset, total_weight) = _compute_partition_offsets(
        sorted_df, count("*"), F.sum(weight)
    )
    partition_window = Window.partitionBy("_range").orderBy("_place")
    cumulative_weight = weight_offset + F.sum(weight).over(partition_window)
    return sorted_df.select(
        *df.columns,
        (row_offset + col("_place") + 1).alias("position"),
        try_divide(cumulative_weight, lit(total_weight)).alias("cumulative_share"),
    )
