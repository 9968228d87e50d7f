"""Deterministic stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from adtally.functions.keys import hash_columns
from adtally.operators.lookup import join_on, look_up


def _exponential_gap(copy_num: Column) -> Column:
    """Return the gap between the random sort keys of consecutive copies of a row.

    Each copy has an exponentially distributed sort key. The gaps between the order statistics
    of n such keys are also exponential, with rates n, n - 1 and so on, so the smallest few can
    be generated without generating all n.
    """
    uniform = (
        shiftrightunsigned(xxhash64("_row", copy_num.cast("bigint")), 12) + 0.5
    ) / 2**52
    return -log(uniform) / (col("_copies") - copy_num + 1)


def _top_n_per_stratum(
    df: DataFrame, strata: Sequence[str], n: int, sort_key: Column
) -> DataFrame:
    # Spark pushes the row_number() limit down to each task before the shuffle.
    rank = row_number().over(Window.partitionBy(*strata).orderBy(sort_key, "_row"))
    return df.withColumn("_place", rank).filter(col("_place") <= n)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows uniformly from each stratum, or all of its rows if it has fewer.

    The sample depends only on the seed and the data, not on row order or partitioning, and
    duplicate rows are separate candidates. Adds ``stratum_rows`` and ``weight``, the number of
    input rows that each sampled row represents.
    """
    # Sample on row hashes so that full rows are shuffled only if they are selected.
    hashed = df.withColumn("_row", hash_columns(df.columns, seed))
    row_key = ["_row", *strata]
    row_counts = hashed.groupBy(*row_key).agg(count("*").alias("_copies"))
    # A row can only be sampled if its first copy ranks in the top n of its stratum.
    candidates = _top_n_per_stratum(
        row_counts, strata, n, _exponential_gap(lit(1))
    ).withColumn("_copy", explode(sequence(lit(1), least("_copies", lit(n)))))
    sort_key = aggregate(
        sequence(lit(1), "_copy"), lit(0.0), lambda acc, i: acc + _exponential_gap(i)
    )
    sampled = (
        _top_n_per_stratum(candidates, strata, n, sort_key)
        .groupBy(*row_key)
        .agg(count("*").alias("_won"))
    )
    stratum_sizes = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(n))
    return (
        look_up(hashed, join_on(sampled, stratum_sizes, strata), row_key, "inner")
        .distinct()
        .withColumn("_draw", explode(sequence(lit(1), "_won")))
        .select(*df.columns, "stratum_rows", weight.alias("weight"))
    )
