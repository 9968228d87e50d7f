"""Compact the small files that repeated loads leave in a store."""

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit

from adtally.functions.numbers import sum_partial_totals, sum_metrics
from adtally.operators.lookup import join_on
from adtally.schema import CAMPAIGN_KEY
from adtally.scratch import materialize
from adtally.sources.store import Change, PartitionedStore, collect_distinct_days

logger = logging.getLogger(__name__)


def list_data_files(store: PartitionedStore) -> DataFrame:
    """Return a snapshot of each data file's ``file_path``, partition and row count (``rows``)."""
    file_path = col("_metadata.file_path") if store.days() else lit("")
    grouped_by_file = store.read().groupBy(
        *store.partition_by, file_path.alias("file_path")
    )
    return materialize(grouped_by_file.agg(count("*").alias("rows")))


def _find_files_to_compact(files_df: DataFrame, store: PartitionedStore) -> DataFrame:
    """Return the files in partitions that need compaction, each with its starting row offset."""
    window = Window.partitionBy(*store.partition_by)
    target_file_count = ceil(F.sum("rows").over(window) / store.rows_per_file)
    has_too_many_files = count("*").over(window) > target_file_count
    has_oversized_file = F.max("rows").over(window) > store.rows_per_file
    row_offset = F.sum("rows").over(window.orderBy("file_path")) - col("rows")
    flagged_df = files_df.withColumns(
        {
            "fragmented": has_too_many_files | has_oversized_file,
            "rows_before": row_offset,
        }
    )
    return materialize(flagged_df.filter("fragmented"))


def compact(store: PartitionedStore) -> DataFrame:
    """Rewrite partitions into the fewest files of at most ``store.rows_per_file`` rows.

    Already compact partitions are skipped. Row counts are validated before any file is replaced,
    and an interrupted run is completed by the next. Returns the pre-compaction file listing.
    """
    store.finish_changes()
    files_before_df = list_data_files(store)
    files_to_compact_df = _find_files_to_compact(files_before_df, store)

    def count_rows_by_partition(df: DataFrame) -> dict[tuple, int]:
        counts = df.groupBy(*store.partition_by).sum("rows").collect()
        return {row[:-1]: row[-1] for row in counts}

    def verify_row_counts(staged_df: DataFrame) -> None:
        if (
            count_rows_by_partition(staged_df.withColumn("rows", lit(1)))
            != expected_counts
        ):
            raise RuntimeError(
                f"Compaction would change the number of rows in {store.path}"
            )

    expected_counts = count_rows_by_partition(files_to_compact_df)
    if expected_counts:
        # A row's position in its partition is its file's offset plus its row index. This splits
        # even the largest partition into full files without numbering its rows in a single task.
        source_df = store.read_days(collect_distinct_days(files_to_compact_df)).select(
            "*", "_metadata.file_path", "_metadata.row_index"
        )
        with_offsets_df = join_on(
            source_df,
            files_to_compact_df.select("file_path", "rows_before"),
            ["file_path"],
        )
        target_file_index = floor(
            (col("rows_before") + col("row_index")) / store.rows_per_file
        )
        num_tasks = max(
            math.ceil(sum(expected_counts.values()) / store.rows_per_file),
            store.spark.sparkContext.defaultParallelism,
        )
        repartitioned_df = with_offsets_df.repartition(
            num_tasks, *store.partition_by, target_file_index
        )
        store.apply(Change(repartitioned_df, arranged=True, verify=verify_row_counts))
    logger.info("Compacted %d partitions of %s", len(expected_counts), store.path)
    return files_before_df


def compaction_summary(
    store: PartitionedStore, files_before_df: DataFrame
) -> DataFrame:
    """Return daily control totals, with file counts before and after compaction."""

    def count_files(files_df: DataFrame, output_col: str) -> DataFrame:
        return files_df.groupBy("date_str").agg(count("*").alias(output_col))

    return (
        store.read()
        .groupBy("date_str", *CAMPAIGN_KEY)
        .agg(count("*").alias("rows"), *sum_metrics("clicks", "spend"))
        .groupBy("date_str")
        .agg(
            F.sum("rows").alias("rows"),
            count("id").alias("campaigns"),
            *sum_partial_totals("clicks", "spend"),
        )
        .join(count_files(files_before_df, "files_before"), "date_str", "left")
        .join(count_files(list_data_files(store), "files_after"), "date_str", "left")
    )
