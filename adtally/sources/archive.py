"""An archive of deliveries and facts, from which any job can be replayed.

An archive is a folder of Parquet tables, each named ``<table>.parquet``:

- ``campaign_feed``, ``network_feed`` and ``paged_feed``: delivered records with ``received_at``
- ``landing_files``: landing files as ``file_name``, ``received_at`` and ``content``
- ``fact_store``: a snapshot of the fact store
- ``repair_rules``: correction rules for label columns
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally.feeds import CAMPAIGN_FEED
from adtally.operators.conform import conform_standard_feeds
from adtally.scratch import new_folder
from adtally.session import ensure_min_parallelism
from adtally.sources.store import PartitionedStore
from adtally.sources.task_files import write_files


@dataclass(frozen=True)
class Archive:
    """Reads an archive's tables and restores working copies of them in the shared folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read an archived table without transforming it."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def facts(self) -> DataFrame:
        """Read the fact store snapshot."""
        return self.table("fact_store")

    def landed_files(self) -> DataFrame:
        """Read the landing files, repartitioning if high compression leaves too few splits."""
        return ensure_min_parallelism(self.table("landing_files"))

    def records(self, *keep: str) -> DataFrame:
        """Read and conform both vendors' deliveries, retaining the source columns in ``keep``."""
        return conform_standard_feeds(
            self.table("campaign_feed"), self.table("network_feed"), keep
        )

    def restore_landing_folder(self) -> str:
        """Write the landing files to a new folder and return its path."""
        folder = new_folder(self.spark, "landing")
        write_files(self.table("landing_files"), folder)
        return folder

    def restore_store(
        self, partition_by: tuple[str, ...] = ("date_str",)
    ) -> PartitionedStore:
        """Write the snapshot to a new partitioned store."""
        path = new_folder(self.spark, "store")
        store = PartitionedStore(self.spark, path, partition_by=partition_by)
        store.append(self.facts())
        return store

    def restore_appended_store(self) -> PartitionedStore:
        """Write the snapshot to a new store in two appends, to get multiple files per partition."""
        store = PartitionedStore(self.spark, new_folder(self.spark, "store"))
        is_campaign_vendor = col("vendor") == CAMPAIGN_FEED.vendor
        store.append(self.facts().filter(is_campaign_vendor))
        store.append(self.facts().filter(~is_campaign_vendor))
        return store
