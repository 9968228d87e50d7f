"""Deterministically deduplicate records by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from adtally.functions.keys import null_safe_join_condition
from adtally.schema import FACT_KEY, LABELS

#: For each key, the record that sorts highest on these columns is kept. Clicks come first
#: because reports exclude facts with null clicks.
DEDUP_ORDER = ("clicks", *LABELS, "impressions", "conversions", "spend")


def group_by_key(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by a leading ``_key_hash`` column and ``keys``, for string or struct aggregates.

    Spark uses sort-based aggregation for these types. Leading with the hash lets it compare
    numbers instead of strings with a common prefix, which halves the time.
    """
    return df.groupBy(xxhash64(*keys).alias("_key_hash"), *keys)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row that sorts highest on the ``order_by`` columns for each key.

    Null sorts lowest, NaN sorts highest, and null keys are equal. Unlike a window, this allows
    partial aggregation, so each task shuffles one row per key however many duplicates it reads.
    """
    payload = [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]
    return (
        group_by_key(df, keys)
        .agg(F.max(struct(*payload)).alias("greatest"))
        .select(*keys, "greatest.*")
        .select(*df.columns)
    )


def deduplicate(records: DataFrame, keys: Sequence[str] = FACT_KEY) -> DataFrame:
    """Keep one record per key (default: vendor, id, event time), regardless of arrival order."""
    return deduplicate_by_max(records, keys, DEDUP_ORDER)


def deduplicate_latest(records: DataFrame) -> DataFrame:
    """Keep the most recently received record per key, so that corrections take precedence."""
    return deduplicate_by_max(records, FACT_KEY, ("received_at", *DEDUP_ORDER))


def without_keys(records: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the records whose fact key is not in ``excluded``, using a null-safe anti join."""
    excluded_keys = excluded.select(*FACT_KEY).alias("other")
    return records.alias("own").join(
        excluded_keys, null_safe_join_condition("own", "other", FACT_KEY), "anti"
    )
