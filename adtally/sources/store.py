"""Parquet storage partitioned by day, used for the fact table."""

import secrets
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally.operators.conform import union_by_name
from adtally.schema import FACT_SCHEMA
from adtally.session import create_empty_df, small_file_settings, run_concurrently
from adtally.sources.changes import ChangeLog, new_change_name
from adtally.sources.filesystem import FileSystem


def collect_distinct_days(df: DataFrame, column: str = "date_str") -> list[str]:
    """Return a column's sorted distinct days. Their low cardinality makes them safe to collect."""
    return sorted(day for [day] in df.select(column).distinct().collect())


def _parse_partition_day(partition_path: str) -> str:
    return partition_path.rpartition("=")[2]


@dataclass(frozen=True)
class Change:
    """Overwrites, appends and deletes to apply to a store atomically.

    Attributes:
        rows: Rows that fully overwrite the partitions they belong to.
        added: Rows to append to their partitions after the overwrite.
        days: Days whose existing rows are removed even if ``rows`` has no replacements.
        arranged: Whether the rows are already repartitioned for writing.
        verify: Callback that validates all staged rows. If it raises, the store is unchanged.
    """

    rows: DataFrame | None = None
    added: DataFrame | None = None
    days: Collection[str] = ()
    arranged: bool = False
    verify: Callable[[DataFrame], None] | None = None


@dataclass(frozen=True)
class PartitionedStore:
    """A partitioned Parquet table with an explicit schema. Assumes a single writer at a time.

    The explicit schema keeps ``date_str`` a string whether or not an ``invalid_date`` partition
    exists, and lets a store that does not exist yet be read as empty. Methods that take days
    match them against the last partition column.
    """

    spark: SparkSession
    path: str
    schema: StructType = field(default_factory=lambda: FACT_SCHEMA)
    partition_by: tuple[str, ...] = ("date_str",)
    rows_per_file: int = 1_000_000

    def days(self) -> list[str]:
        """List the stored days using only partition directory names."""
        return sorted(set(self._day_folders().values()))

    def read(self) -> DataFrame:
        """Read the whole store."""
        return self._read_folders(
            [self.path] if FileSystem(self.spark).exists(self.path) else []
        )

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the given days without listing or opening files in other partitions."""
        requested_days = set(days)
        partitions = self._day_folders()
        return self._read_folders(
            [path for path, day in partitions.items() if day in requested_days]
        )

    def read_range(self, first_day: date, last_day: date) -> DataFrame:
        """Read the days from ``first_day`` to ``last_day``, inclusive."""
        start = first_day.isoformat()
        end = last_day.isoformat()
        partitions = self._day_folders()
        return self._read_folders(
            [path for path, day in partitions.items() if start <= day <= end]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, keeping all existing data."""
        self.finish_changes()
        self._write(self._lay_out(df), self.path, "append")

    def replace_partitions(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Retry the call if it is interrupted. Retrying is unsafe for rows read from this store,
        so use ``apply`` for those.

        Args:
            df: Rows that fully overwrite the partitions they belong to.
            arranged: Whether the caller has already repartitioned the rows for writing.
        """
        self.finish_changes()
        self._write(self._lay_out(df, arranged), self.path, "overwrite")

    def apply(self, change: Change, name: str | None = None) -> None:
        """Apply a change with no data loss on failure, even if it is derived from this store.

        The change is fully staged and then renamed into place. Call ``finish_changes`` before
        reading its source rows.

        Args:
            name: Identifies the change for ``undo``. A named change is applied only once.
        """
        self.finish_changes()
        if name is None or not self._changes().is_finished(name):
            apply_atomically((self, change), name=name)

    def undo(self, name: str) -> list[str]:
        """Roll back the days that the named change overwrote, created or deleted.

        Later changes to those days are also reverted. Returns the affected days, even on a retry.
        """
        self.finish_changes()
        return sorted(
            {
                _parse_partition_day(partition)
                for partition in self._changes().undo(name)
            }
        )

    def finish_changes(self) -> None:
        """Complete any fully staged change whose commit was interrupted."""
        change_log = self._changes()
        for name in change_log.unfinished():
            change_log.commit(name)

    def _changes(self) -> ChangeLog:
        return ChangeLog(FileSystem(self.spark), self.path, self.partition_by)

    def _stage(self, change: Change, name: str) -> None:
        change_log = self._changes()
        staging_dir = change_log.staging(name)
        outputs = {
            f"{staging_dir}/rows": change.rows,
            f"{staging_dir}/added": change.added,
        }
        dfs_by_path = {path: df for path, df in outputs.items() if df is not None}
        writes = (
            partial(self._write, self._lay_out(df, change.arranged), path, "overwrite")
            for path, df in dfs_by_path.items()
        )
        run_concurrently(self.spark, *writes)
        if change.days:
            days = set(change.days)
            partitions = change_log.partitions(self.path)
            change_log.stage_removal(
                name,
                (path for path in partitions if _parse_partition_day(path) in days),
            )
        if change.verify is not None:
            change.verify(union_by_name(map(self._staged_rows, dfs_by_path)))

    def _staged_rows(self, staged_path: str) -> DataFrame:
        return replace(self, path=staged_path).read()

    def _lay_out(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        df = df.select(*self.schema.names)
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        return df if arranged else df.hint("rebalance", *self.partition_by)

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        # Use static overwrite in staging to clear files left by a previous attempt.
        overwrite_mode = "dynamic" if path == self.path else "static"
        # Writes share a temporary directory unless their attempt IDs differ. Without a unique ID,
        # an append would also publish the committed task output of an earlier, killed job.
        (
            df.write.mode(mode)
            .option("mapreduce.job.application.attempt.id", secrets.randbits(30) + 1)
            .options(
                partitionOverwriteMode=overwrite_mode,
                maxRecordsPerFile=self.rows_per_file,
            )
            .partitionBy(*self.partition_by)
            .parquet(path)
        )

    def _day_folders(self) -> dict[str, str]:
        """Map each partition directory to its day."""
        pattern = "/".join(
            [self.path, *(f"{column}=*" for column in self.partition_by)]
        )
        return {
            path: _parse_partition_day(path)
            for path in FileSystem(self.spark).glob(pattern)
        }

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if self._changes().unfinished():
            raise RuntimeError(
                f"{self.path} may lack rows until a change of it is finished"
            )
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with small_file_settings(self.spark):
            return reader.parquet(*paths).select(*self.schema.names)


def apply_atomically(
    *changes: tuple[PartitionedStore, Change], name: str | None = None
) -> None:
    """Apply changes to several stores atomically. The rows may be read from any of them.

    All changes are staged first; the first store's commit is the commit point for all of them.
    Call ``recover_committed_changes`` beforehand with the same stores in the same order.
    """
    name = name or new_change_name()
    staging_jobs = (partial(store._stage, change, name) for store, change in changes)
    run_concurrently(changes[0][0].spark, *staging_jobs)
    for store, _ in changes:
        store._changes().commit(name)


def recover_committed_changes(
    primary_store: PartitionedStore, *other_stores: PartitionedStore
) -> None:
    """Roll forward the changes committed by an interrupted ``apply_atomically`` call."""
    primary_store.finish_changes()
    for change_log in (store._changes() for store in other_stores):
        committed = filter(primary_store._changes().is_finished, change_log.staged())
        for name in {*change_log.unfinished(), *committed}:
            change_log.commit(name)
