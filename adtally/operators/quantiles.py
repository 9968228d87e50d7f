"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, shiftright, when

from adtally.operators.lookup import join_on

_BUCKET_BITS = 12


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per group, at ascending rank ``ceil(pct / 100 * n)``.

    Values are grouped into buckets of width 4,096. A cumulative count over the buckets locates
    the one containing each target rank, and only that bucket is searched value by value.

    Args:
        counts: One row per group and integer ``value``, with its frequency in ``weight``.
        percentiles: Mapping of output column name to the percentile to compute.
    """
    bucketed = counts.withColumn("_bucket", shiftright(value, _BUCKET_BITS))
    window = Window.partitionBy(*keys)
    buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(F.sum(weight).alias("_size"))
        .withColumn(
            "_before", F.sum("_size").over(window.orderBy("_bucket")) - col("_size")
        )
        .withColumn("_all", F.sum("_size").over(window))
    )

    def reaches_rank(count: Column, pct: int) -> Column:
        return count * 100 >= col("_all") * pct

    contains_rank = (
        reaches_rank(col("_before") + col("_size"), pct)
        & ~reaches_rank(col("_before"), pct)
        for pct in percentiles.values()
    )
    target_buckets = buckets.filter(array_contains(array(*contains_rank), True))
    cumulative_count = F.sum(weight).over(
        Window.partitionBy(*keys, "_bucket").orderBy(value)
    )
    return (
        join_on(bucketed, target_buckets, [*keys, "_bucket"], "inner")
        .withColumn("_through", col("_before") + cumulative_count)
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(reaches_rank(col("_through"), pct), col(value))).alias(name)
                for name, pct in percentiles.items()
            )
        )
    )
