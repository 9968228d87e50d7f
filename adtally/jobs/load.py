"""The main ETL job: load the landing folder into the store and publish reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adtally.feeds import STANDARD_FEEDS, Feed
from adtally.jobs.publish import publish_reports
from adtally.operators.conform import with_load_time
from adtally.operators.dedup import deduplicate
from adtally.session import small_file_settings
from adtally.sources.filesystem import FileSystem
from adtally.sources.landing import read_landing_folder
from adtally.sources.store import Change, PartitionedStore

logger = logging.getLogger(__name__)


def load_records(
    records: DataFrame, store: PartitionedStore, load_time: str | None = None
) -> None:
    """Deduplicate conformed records and overwrite the partitions they belong to.

    The load is idempotent. The input must contain complete partitions: a single late record
    overwrites all other facts for its date. Use ``jobs.merge`` for partial deliveries.
    """
    store.replace_partitions(with_load_time(deduplicate(records), load_time))


def load_with_backup(
    records: DataFrame,
    store: PartitionedStore,
    backup_name: str,
    load_time: str | None = None,
) -> None:
    """Load like ``load_records``, backing up old partitions for ``store.undo(backup_name)``.

    Partitions are renamed, not copied. Rerunning a completed load with the same name is a no-op.
    """
    store.apply(Change(with_load_time(deduplicate(records), load_time)), backup_name)


def load_landing_folder(
    landing_folder: str,
    store: PartitionedStore,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
    load_time: str | None = None,
) -> None:
    """Load the files of all feeds into the store, overwriting the affected date partitions."""
    with small_file_settings(store.spark):
        load_records(
            read_landing_folder(store.spark, landing_folder, feeds), store, load_time
        )
    logger.info("Loaded %s into %s", landing_folder, store.path)


def load_and_report(
    spark: SparkSession,
    landing_folder: str,
    store_folder: str,
    report_folder: str,
    feeds: Sequence[Feed] = STANDARD_FEEDS,
) -> dict[str, DataFrame]:
    """Load the landing folder, then publish the standard reports over the whole store.

    Returns the reports by name. If the landing folder is missing or empty, nothing is written
    and the result is empty. If the load fails, the error is raised before any report is modified.
    """
    if not FileSystem(spark).has_entries(landing_folder):
        logger.warning("Nothing has landed in %s", landing_folder)
        return {}
    store = PartitionedStore(spark, store_folder)
    load_landing_folder(landing_folder, store, feeds)
    return publish_reports(store.read(), report_folder)
