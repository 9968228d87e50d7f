"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

Each column is split into quantile buckets, rows are sorted by the Hilbert index of their buckets,
and the sorted rows are split into contiguous ranges. The curve preserves locality, so each range
has a compact bounding box and tight min/max file statistics. Only built-in functions are used.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    expr,
    get,
    greatest,
    lit,
    struct,
    when,
)

from adtally.functions.text import quote_identifier
from adtally.operators.ordering import with_cumulative_share, with_position
from adtally.session import run_concurrently

_SHARD_COLUMNS = ("curve_index", "shard", "slot")


def _quantile_bucket(rows: DataFrame, column: str, bits: int) -> Column:
    """Return each value's quantile bucket in ``[0, 2 ** bits)``, based on its midpoint rank.

    Buckets are computed from exact counts over all rows. One row per bucket is collected.
    """
    counts = (
        rows.groupBy(col(column).alias("value"))
        .count()
        .filter(col("value").isNotNull())
    )
    shares = with_cumulative_share(counts, [col("value")], col("count"))
    boundaries = (
        shares.groupBy(ceil(col("cumulative_share") * (1 << bits)).alias("end"))
        .agg(F.min("value").alias("least"))
        .collect()
    )
    ends, min_values = zip(*sorted(boundaries) or [(0, None)])
    buckets = [0, *((start + end) // 2 for start, end in zip((0, *ends), ends))]
    edges = array(*map(lit, min_values))
    bucket_index = aggregate(
        lit([1 << bit for bit in reversed(range(len(min_values).bit_length()))]),
        lit(0),
        lambda acc, step: when(
            get(edges, acc + step - 1) <= col(column), acc + step
        ).otherwise(acc),
    )
    return get(lit(buckets), bucket_index).cast("long")


def with_curve_index(rows: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace integer coordinates below ``2 ** bits`` with their Hilbert ``curve_index``.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004). Starting at the
    most significant bit, it undoes each sub-cube's reflection and rotation; the interleaved bits
    are then the Gray code of the index.
    """
    if bits * len(axes) > 63:
        raise ValueError("The curve index must fit in 63 bits")
    first_axis = axes[0]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = f"getbit({axis}, {bit}) = 1"
            diff_bits = f"({first_axis} ^ {axis}) & {low_mask}"
            exchanged = {axis: expr(f"{axis} ^ if({is_set}, 0, {diff_bits})")}
            reflected = {
                first_axis: expr(
                    f"{first_axis} ^ if({is_set}, {low_mask}, {diff_bits})"
                )
            }
            rows = rows.withColumns(exchanged | reflected)
    gray_code = " | ".join(
        f"shiftleft(bigint(getbit({axis}, {bit})), {bit * len(axes) + offset})"
        for bit in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    return reduce(
        lambda df, shift: df.withColumn(
            "curve_index", expr(f"curve_index ^ shiftright(curve_index, {shift})")
        ),
        (1, 2, 4, 8, 16, 32),
        rows.withColumn("curve_index", expr(gray_code)).drop(*axes),
    )


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, ``shard``, and zero-based ``slot`` within the shard.

    Null dimension values go to the lowest bucket. Ties on the curve are ordered by ``doc_id``,
    nulls first, so a skewed bucket is spread across tasks and shards. Duplicate rows each get a
    slot. The text is ignored unless ``weight`` uses it. Existing columns with the output names are
    overwritten and all others are preserved. Empty input produces empty output.

    Args:
        dimensions: Numeric, string or datetime columns that readers will filter on.
        weight: The quantity to balance, such as size in bytes; nulls and values under 1 count as 1.
            Each shard's total then differs from the mean by at most the largest row weight.
            Without a weight, shard row counts differ by at most one.
        bits: Each dimension has ``2 ** bits`` buckets.
    """
    buckets = run_concurrently(
        documents.sparkSession,
        *(partial(_quantile_bucket, documents, name, bits) for name in dimensions),
    )
    axes = [f"axis_{i}" for i in range(len(buckets))]
    passthrough_cols = [
        col(quote_identifier(name)) for name in documents.drop(*_SHARD_COLUMNS).columns
    ]
    points = documents.select(
        struct(*passthrough_cols).alias("row"),
        greatest(lit(1), lit(1) if weight is None else weight)
        .cast("long")
        .alias("weight"),
        *(bucket.alias(axis) for bucket, axis in zip(buckets, axes)),
    )
    indexed = with_curve_index(points, axes, bits)
    sort_keys = [col("curve_index"), col("row.doc_id")]
    if weight is None:
        ranked = with_position(indexed, sort_keys)
        shard = expr(f"(position - 1) * {shards} div {max(1, documents.count())}")
    else:
        ranked = with_cumulative_share(indexed, sort_keys, col("weight"))
        shard = ceil(col("cumulative_share") * shards) - 1
    ranked = ranked.withColumn("shard", shard.cast("int"))
    shard_starts = dict(ranked.groupBy("shard").agg(F.min("position")).collect())
    shard_start = get(lit([shard_starts.get(i, 0) for i in range(shards)]), "shard")
    return ranked.select(
        "row.*", "curve_index", "shard", (col("position") - shard_start).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new Parquet table partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``min_<name>`` and ``max_<name>`` statistics for data skipping."""
    return sharded_df.groupBy("shard").agg(
        *(F.min(name).alias(f"min_{name}") for name in dimensions),
        *(F.max(name).alias(f"max_{name}") for name in dimensions),
    )
