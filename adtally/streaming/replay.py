"""Replay archived deliveries into a stream in arrival order, e.g. for a backfill."""

import math
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.times import timestamp_to_instant
from adtally.scratch import new_folder
from adtally.session import small_file_settings
from adtally.sources.filesystem import FileSystem
from adtally.sources.landing import watch_files
from adtally.sources.task_files import write_files
from adtally.streaming.runner import StreamRunner

NUM_WAVES = 3

_MIN_ROWS_PER_FILE = 10_000
_MIN_RECORDS_PER_PARTITION = 1_000_000

#: Starts or resumes a query on a stream.
QueryStarter = Callable[[DataFrame, StreamRunner], StreamingQuery]


class Inbox(Protocol):
    """A streaming source directory that receives an archived table in waves (arrival-time slices)."""

    #: The total record count across all waves, if known before reading.
    records: int | None

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the source directory."""

    def deliver(self, wave: int) -> None:
        """Add one wave's files to the source directory."""


def _assign_waves(df: DataFrame, arrival: Column) -> tuple[DataFrame, int]:
    """Add a ``wave`` column by approximate arrival-time quantile; also return the row count."""
    quantiles = [wave / NUM_WAVES for wave in range(1, NUM_WAVES)]
    cutoffs, row_count = df.agg(
        percentile_approx(arrival, quantiles, 100), count("*")
    ).first()
    early_waves = (
        when(arrival <= cutoff, wave) for wave, cutoff in enumerate(cutoffs or [])
    )
    return df.withColumn("wave", coalesce(*early_waves, lit(NUM_WAVES - 1))), row_count


class TableInbox:
    """An inbox of Parquet files. All waves are staged in one pass, then moved in one at a time."""

    def __init__(self, table: DataFrame, arrival: Column | None = None) -> None:
        self._table = table
        self._files = FileSystem(table.sparkSession)
        self._folder = new_folder(table.sparkSession, "inbox")
        arrival = timestamp_to_instant("received_at") if arrival is None else arrival
        waves, self.records = _assign_waves(table, arrival)
        cores = table.sparkSession.sparkContext.defaultParallelism
        rows_per_core = math.ceil(self.records / NUM_WAVES / cores)
        writer = waves.write.option(
            "maxRecordsPerFile", max(rows_per_core, _MIN_ROWS_PER_FILE)
        )
        writer.partitionBy("wave").parquet(f"{self._folder}/waiting")
        self._files.create_folder(f"{self._folder}/arrived")

    def stream(self) -> DataFrame:
        reader = self._table.sparkSession.readStream.schema(self._table.schema)
        return reader.parquet(f"{self._folder}/arrived", recursiveFileLookup=True)

    def deliver(self, wave: int) -> None:
        staging_path = f"{self._folder}/waiting/wave={wave}"
        target_path = f"{self._folder}/arrived/{wave}"
        if self._files.exists(staging_path):
            self._files.rename(staging_path, target_path)
        else:
            self._table.limit(0).write.parquet(target_path)


class LandingInbox:
    """An inbox that receives archived files in their original format."""

    records = None

    def __init__(self, files: DataFrame) -> None:
        self._waves, _ = _assign_waves(files, timestamp_to_instant("received_at"))
        self._folder = new_folder(files.sparkSession, "landing")
        FileSystem(files.sparkSession).create_folder(self._folder)

    def stream(self) -> DataFrame:
        return watch_files(self._waves.sparkSession, self._folder)

    def deliver(self, wave: int) -> None:
        write_files(self._waves.filter(col("wave") == wave), self._folder)


def _choose_partition_count(
    spark: SparkSession, inboxes: Sequence[Inbox]
) -> int | None:
    """Size the partition count so a small replay avoids many nearly empty state partitions."""
    if any(inbox.records is None for inbox in inboxes):
        return None
    full_partitions = (
        sum(inbox.records for inbox in inboxes) // _MIN_RECORDS_PER_PARTITION
    )
    target_partitions = max(full_partitions, spark.sparkContext.defaultParallelism)
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def replay(stream: DataFrame, start_query: QueryStarter, *inboxes: Inbox) -> None:
    """Deliver each wave, then resume the query from its checkpoint and run it to completion."""
    spark = stream.sparkSession
    runner = StreamRunner(
        new_folder(spark, "progress"),
        partitions=_choose_partition_count(spark, inboxes),
    )
    with small_file_settings(spark):
        for wave in range(NUM_WAVES):
            for inbox in inboxes:
                inbox.deliver(wave)
            start_query(stream, runner).awaitTermination()
