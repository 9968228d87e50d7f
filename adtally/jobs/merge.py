"""Merge partial deliveries into the store by key, instead of overwriting whole partitions.

A key determines its date partition, so only the partitions affected by a delivery are read,
and only those with updated rows are rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, struct, when

from adtally.functions.numbers import amount_or_zero, sum_money
from adtally.operators.conform import union_by_name, with_load_time
from adtally.operators.dedup import (
    DEDUP_ORDER,
    deduplicate,
    group_by_key,
    deduplicate_latest,
    without_keys,
)
from adtally.operators.filters import filter_valid_dates
from adtally.operators.lookup import broadcast_if_small, join_on
from adtally.schema import FACT_KEY, RECORD_COLUMNS
from adtally.scratch import materialize
from adtally.session import cached
from adtally.sources.filesystem import FileSystem
from adtally.sources.store import Change, PartitionedStore, collect_distinct_days

# Folder with a marker for each date partition that has null event timestamps. Readers skip it.
_MISFILED = "_misfiled"


def import_facts(facts: DataFrame, store: PartitionedStore) -> None:
    """Append facts from another tool, which may have null timestamps in valid date partitions.

    Those partitions are marked so that ``upsert`` can find such facts without a full scan.
    """
    fs = FileSystem(store.spark)
    for day in collect_distinct_days(
        filter_valid_dates(facts).filter(isnull("event_timestamp"))
    ):
        fs.touch(f"{store.path}/{_MISFILED}/{day}")
    store.append(facts)


def _list_misfiled_days(store: PartitionedStore) -> list[str]:
    markers = FileSystem(store.spark).glob(f"{store.path}/{_MISFILED}/*")
    return [marker.rpartition("/")[2] for marker in markers]


def _get_batch_keys(batch_df: DataFrame) -> DataFrame:
    """Return the batch's keys, broadcast if small enough to avoid shuffling the stored rows."""
    return broadcast_if_small(batch_df.select(*FACT_KEY))


def _replace_keys(
    store: PartitionedStore, facts: DataFrame, keys_df: DataFrame, days: list[str]
) -> None:
    """Upsert facts, rewriting only ``days``, the partitions with rows that match ``keys_df``."""
    in_rewritten_days = col("date_str").isin(days)
    rewritten_df = None
    if days:
        unmatched_df = without_keys(store.read_days(days), keys_df)
        rewritten_df = union_by_name([unmatched_df, facts.filter(in_rewritten_days)])
    store.apply(Change(rewritten_df, added=facts.filter(~in_rewritten_days), days=days))


def upsert(
    records: DataFrame, store: PartitionedStore, load_time: str | None = None
) -> None:
    """Upsert the latest record per key by ``received_at``, replacing all its stored rows."""
    store.finish_changes()
    with cached(with_load_time(deduplicate_latest(records), load_time)) as batch_df:
        stored_df = store.read_days(
            [*collect_distinct_days(batch_df), *_list_misfiled_days(store)]
        )
        keys_df = _get_batch_keys(batch_df)
        _replace_keys(
            store,
            batch_df,
            keys_df,
            collect_distinct_days(join_on(stored_df, keys_df, FACT_KEY, "semi")),
        )


def find_keys_to_upsert(batch_df: DataFrame, store: PartitionedStore) -> DataFrame:
    """Find keys that are new or whose latest record in ``batch_df`` supersedes all stored ones.

    Only stored rows that match a key in the batch are compared.

    Returns:
        One row per key, with structs for the ``new`` record and the latest ``old`` one (or null).
    """
    matched_df = join_on(
        store.read_days(collect_distinct_days(batch_df)),
        _get_batch_keys(batch_df),
        FACT_KEY,
        "semi",
    )
    record_struct = struct("received_at", *DEDUP_ORDER, *FACT_KEY, "date_str")
    combined_df = union_by_name(
        [
            matched_df.withColumn("old", record_struct),
            batch_df.withColumn("new", record_struct),
        ]
    )
    return materialize(
        group_by_key(combined_df, FACT_KEY)
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
        .filter(isnull("old") | (col("new") > col("old")))
        .select("new", "old")
    )


def merge_latest(records: DataFrame, store: PartitionedStore) -> None:
    """Merge into a store that tracks ``received_at``, never overwriting newer data with older.

    Merges are order-independent and idempotent: repeating one modifies no files.
    """
    store.finish_changes()
    with cached(records.select(*store.schema.names)) as batch_df:
        changes_df = find_keys_to_upsert(batch_df, store)
    upserts_df = changes_df.select("new.*")
    superseded_df = changes_df.filter(isnotnull("old")).select("old.*")
    _replace_keys(
        store,
        upserts_df,
        _get_batch_keys(superseded_df),
        collect_distinct_days(superseded_df),
    )


def insert_new(
    records: DataFrame, store: PartitionedStore, load_time: str | None = None
) -> None:
    """Append one fact for each key not yet in the store, leaving existing facts unchanged."""
    store.finish_changes()
    with cached(deduplicate(records)) as batch_df:
        inserts_df = without_keys(
            batch_df, store.read_days(collect_distinct_days(batch_df))
        )
        store.append(with_load_time(inserts_df, load_time))


def preview_reload(records: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count the keys that overwriting the records' partitions would add, change, keep or delete."""
    batch_df = materialize(deduplicate(records))
    affected_df = stored_df.filter(
        col("date_str").isin(collect_distinct_days(batch_df))
    ).select(*RECORD_COLUMNS)
    combined_df = batch_df.withColumn("is_new", lit(True)).unionByName(
        affected_df.withColumn("is_new", lit(False))
    )
    content = struct(*DEDUP_ORDER)
    is_new = col("is_new")
    # All stored rows for a key equal the new fact if and only if both their min and max do.
    comparison_df = group_by_key(combined_df, [*FACT_KEY, "date_str"]).agg(
        F.max(when(is_new, content)).alias("new"),
        F.min(when(~is_new, content)).alias("least_old"),
        F.max(when(~is_new, content)).alias("greatest_old"),
        sum_money(amount_or_zero("spend")).alias("spend"),
    )
    is_unchanged = (col("new") == col("least_old")) & (
        col("new") == col("greatest_old")
    )
    is_deleted = isnull("new")
    return comparison_df.groupBy("date_str", "vendor").agg(
        count_if(isnull("least_old")).alias("added"),
        count_if(~is_unchanged).alias("changed"),
        count_if(is_unchanged).alias("unchanged"),
        count_if(is_deleted).alias("lost"),
        sum_money(when(is_deleted, col("spend")).otherwise(0.0)).alias("lost_spend"),
    )
