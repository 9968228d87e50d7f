"""Streaming queries that maintain a store.

They rely on the store itself to track earlier batches, so they hold no streaming state, need no
watermark and never drop late records. Batch writes are idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from adtally.feeds import STANDARD_FEEDS, Feed
from adtally.functions.times import received_day
from adtally.jobs.merge import insert_new, merge_latest
from adtally.quality.validation import split_valid_invalid, with_failed_rules
from adtally.schema import RECORD_SCHEMA
from adtally.session import cached, run_concurrently
from adtally.sources.landing import Cutting, conform_files, watch_files
from adtally.sources.store import PartitionedStore
from adtally.streaming.runner import StreamRunner

#: The schema for a store that tracks each record's arrival time.
RECEIVED_SCHEMA = StructType(
    [*RECORD_SCHEMA, StructField("received_at", TimestampNTZType())]
)

_ACCEPTED_SCHEMA = StructType([*RECEIVED_SCHEMA, StructField("batch", LongType())])
_REJECTED_SCHEMA = StructType(
    [*_ACCEPTED_SCHEMA, StructField("failed_rules", StringType())]
)


@dataclass(frozen=True)
class InsertOnlyStream:
    """Inserts each key into a store once, keeping the first record delivered."""

    store: PartitionedStore

    def start(self, records: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the query on a stream of conformed records."""
        return runner.start(records, lambda batch, _: insert_new(batch, self.store))


@dataclass(frozen=True)
class FileIngestionStream:
    """Inserts new keys from landed files into a store, reading large files as a batch load does."""

    store: PartitionedStore
    feeds: Sequence[Feed] = STANDARD_FEEDS
    cutting: Cutting = Cutting()

    def watch(self, landing_dir: str) -> DataFrame:
        """Return the file stream to pass to ``start``."""
        return watch_files(self.store.spark, landing_dir, self.feeds, self.cutting)

    def start(self, files: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the query on a stream of landed files."""
        return runner.start(files, self._add_files)

    def _add_files(self, files: DataFrame, _: int) -> None:
        with cached(files) as batch:
            insert_new(conform_files(batch, self.feeds, self.cutting), self.store)


@dataclass(frozen=True)
class UpsertStream:
    """Upserts records into a store, keeping the latest for each key by ``received_at``."""

    spark: SparkSession
    folder: str

    @property
    def store(self) -> PartitionedStore:
        """The store holding the current record for each key."""
        return PartitionedStore(self.spark, self.folder, RECEIVED_SCHEMA)

    def start(self, records: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the query on a stream of conformed records."""
        return runner.start(records, lambda batch, _: merge_latest(batch, self.store))


@dataclass(frozen=True)
class ValidatingStream:
    """Validates each incoming record and routes it to a store or a quarantine, exactly once.

    Each batch writes its own partitions and overwrites them on retry.
    """

    spark: SparkSession
    store_folder: str
    quarantine_folder: str

    @property
    def store(self) -> PartitionedStore:
        """The store of accepted records."""
        return PartitionedStore(
            self.spark, self.store_folder, _ACCEPTED_SCHEMA, ("batch",)
        )

    @property
    def quarantine(self) -> PartitionedStore:
        """The store of rejected records, with the validation rules they failed."""
        return PartitionedStore(
            self.spark, self.quarantine_folder, _REJECTED_SCHEMA, ("batch",)
        )

    def start(self, records: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the query on a stream of conformed records."""
        return runner.start(records, self._write_batch)

    def _write_batch(self, records: DataFrame, batch_id: int) -> None:
        with cached(with_failed_rules(records)) as validated:
            accepted, rejected = split_valid_invalid(
                validated.withColumn("batch", lit(batch_id))
            )
            run_concurrently(
                self.spark,
                partial(self.store.replace_partitions, accepted, arranged=True),
                partial(self.quarantine.replace_partitions, rejected, arranged=True),
            )

    def health(self, max_rejection_rate: float = 0.25) -> DataFrame:
        """Count accepted and rejected records per vendor and arrival day; flag high rejection rates."""
        all_records = self.store.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        is_rejected = isnotnull("failed_rules")
        return all_records.groupBy("vendor", received_day().alias("received_day")).agg(
            count_if(~is_rejected).alias("accepted"),
            count_if(is_rejected).alias("rejected"),
            count_if(is_rejected & isnull("event_timestamp")).alias("undated"),
            (count_if(is_rejected) > count("*") * max_rejection_rate).alias("alert"),
        )
