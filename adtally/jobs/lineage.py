"""Load the landing folder and track the source file and record of each fact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adtally.feeds import STANDARD_FEEDS, Feed
from adtally.functions.times import received_time
from adtally.operators.conform import with_load_time
from adtally.operators.dedup import DEDUP_ORDER, group_by_key
from adtally.operators.lookup import broadcast_if_small, join_on
from adtally.schema import FACT_KEY, FACT_SCHEMA
from adtally.scratch import materialize
from adtally.session import small_file_settings
from adtally.sources.landing import ORIGIN, read_landing_folder
from adtally.sources.store import (
    Change,
    PartitionedStore,
    apply_atomically,
    recover_committed_changes,
)

#: One row per fact: its metrics, its source, and counts of ``records`` and ``files`` with its key.
LINEAGE_SCHEMA = StructType(
    [
        *(FACT_SCHEMA[name] for name in (*FACT_KEY, "clicks", "spend")),
        StructField("file_name", StringType()),
        StructField("record_no", LongType()),
        StructField("received_at", StringType()),
        StructField("records", LongType()),
        StructField("files", LongType()),
        FACT_SCHEMA["date_str"],
    ]
)


def deduplicate_with_lineage(records: DataFrame) -> DataFrame:
    """Deduplicate records with ``ORIGIN`` columns, counting ``records`` and ``files`` per key.

    Among identical records, the source is chosen by earliest arrival, then file name and position.
    """
    key_cols = [*FACT_KEY, "date_str"]
    versions_df = materialize(
        records.withColumn("content", struct(*DEDUP_ORDER))
        .groupBy(*key_cols, "content", "received_at", "file_name")
        .agg(F.min("record_no").alias("record_no"), count("*").alias("copies"))
    )
    deduplicated_df = group_by_key(versions_df, key_cols).agg(
        F.max("content").alias("content"),
        F.sum("copies").alias("records"),
        count_distinct("file_name").alias("files"),
    )
    return (
        join_on(
            versions_df,
            deduplicated_df.drop("_key_hash"),
            [*key_cols, "content"],
            "inner",
        )
        .groupBy(*key_cols, "content", "records", "files")
        .agg(F.min(struct(*ORIGIN)).alias("origin"))
        .select(*key_cols, "content.*", "origin.*", "records", "files")
    )


def load_with_lineage(
    landing_folder: str,
    store: PartitionedStore,
    lineage_store: PartitionedStore,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
    arrivals: DataFrame | None = None,
) -> None:
    """Load the landing files, atomically overwriting their date partitions in both stores.

    Args:
        lineage_store: A table with ``LINEAGE_SCHEMA``.
        arrivals: One ``received_at`` per ``file_name``, overriding file modification times.
    """
    recover_committed_changes(store, lineage_store)
    with small_file_settings(store.spark):
        records = read_landing_folder(
            store.spark, landing_folder, feeds, with_origin=True
        )
        if arrivals is not None:
            arrival_times_df = broadcast_if_small(
                arrivals.select("file_name", "received_at")
            )
            records = records.drop("received_at").join(
                arrival_times_df, "file_name", "left"
            )
        lineage_df = materialize(
            deduplicate_with_lineage(records).withColumn("received_at", received_time())
        )
    apply_atomically(
        (store, Change(with_load_time(lineage_df))), (lineage_store, Change(lineage_df))
    )
