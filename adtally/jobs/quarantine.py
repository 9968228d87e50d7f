"""Load valid records, quarantine invalid ones, and release those that can be repaired."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from adtally.functions.numbers import amount_or_zero
from adtally.functions.times import partition_day, received_time
from adtally.operators.conform import with_load_time
from adtally.quality.dates import parse_time_lenient
from adtally.quality.repair import repair_labels
from adtally.quality.validation import split_valid_invalid, with_failed_rules
from adtally.schema import FACT_SCHEMA, RECORD_SCHEMA
from adtally.scratch import materialize
from adtally.session import run_concurrently
from adtally.sources.store import (
    Change,
    PartitionedStore,
    apply_atomically,
    collect_distinct_days,
    recover_committed_changes,
)

QUARANTINE_SCHEMA = StructType(
    [*RECORD_SCHEMA, StructField("failed_rules", StringType())]
)

#: Quarantine schema extended with the columns needed to repair a missing event timestamp.
REPAIRABLE_SCHEMA = StructType(
    [
        *QUARANTINE_SCHEMA,
        StructField("raw_time", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

#: Fact schema extended with the rules that released facts originally failed (null for other facts).
RELEASED_SCHEMA = StructType([*FACT_SCHEMA, QUARANTINE_SCHEMA["failed_rules"]])


def _replace_days(store: PartitionedStore, rows: DataFrame, days: set[str]) -> int:
    """Let ``days`` hold exactly ``rows`` and return the number of rows found there afterwards."""
    store.replace_partitions(rows)
    if stale_days := (days & set(store.days())) - set(collect_distinct_days(rows)):
        store.apply(Change(days=stale_days))
    return store.read_days(days).count()


def validate_and_quarantine(
    records: DataFrame,
    store: PartitionedStore,
    quarantine: PartitionedStore,
    rules: Mapping[str, Column] | None = None,
) -> None:
    """Write valid records to the store and quarantine invalid ones with their failed rules.

    The input's date partitions are overwritten in both tables. Reloading a delivery is therefore
    idempotent, and a corrected delivery clears its previously rejected records from quarantine.

    Raises:
        RuntimeError: If the row counts read back from both tables do not sum to the input count.
    """
    recover_committed_changes(store, quarantine)
    checked_df = materialize(with_failed_rules(records, rules))
    counts_by_day = dict(checked_df.groupBy("date_str").count().collect())
    valid_df, invalid_df = split_valid_invalid(checked_df)
    written_counts = run_concurrently(
        store.spark,
        partial(_replace_days, store, with_load_time(valid_df), set(counts_by_day)),
        partial(_replace_days, quarantine, invalid_df, set(counts_by_day)),
    )
    if sum(written_counts) != sum(counts_by_day.values()):
        raise RuntimeError(
            f"{sum(counts_by_day.values())} records came in but {written_counts} were written"
        )


def repair_records(records: DataFrame, repair_rules: DataFrame) -> DataFrame:
    """Repair labels, default spend to 0, and fill null timestamps from raw or arrival time."""
    event_timestamp = coalesce(
        "event_timestamp", parse_time_lenient("raw_time"), received_time()
    )
    return (
        repair_labels(records, repair_rules)
        .withColumns(
            {"spend": amount_or_zero("spend"), "event_timestamp": event_timestamp}
        )
        .withColumn("date_str", partition_day("event_timestamp"))
    )


def release_quarantine(
    store: PartitionedStore,
    quarantine: PartitionedStore,
    repair_rules: DataFrame,
    rules: Mapping[str, Column] | None = None,
) -> None:
    """Move quarantined records that are valid after repair to the store; leave others unchanged.

    Both tables are updated atomically, so an interrupted run is safe to retry. No existing file
    in ``store`` is rewritten. The quarantine must have ``REPAIRABLE_SCHEMA``.
    """
    recover_committed_changes(store, quarantine)
    repaired_df = repair_records(
        quarantine.read().withColumn("original", struct("*")), repair_rules
    )
    valid_df, invalid_df = split_valid_invalid(
        materialize(with_failed_rules(repaired_df, rules))
    )
    if days := collect_distinct_days(valid_df, "original.date_str"):
        released_df = with_load_time(valid_df.select("*", "original.failed_rules"))
        remaining_df = invalid_df.select("original.*").filter(
            col("date_str").isin(days)
        )
        apply_atomically(
            (store, Change(added=released_df)),
            (quarantine, Change(remaining_df, days=days)),
        )
