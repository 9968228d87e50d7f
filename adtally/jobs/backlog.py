"""Load a backlog of deliveries in resumable monthly batches."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from adtally.functions.times import extract_month_str, received_day
from adtally.jobs.load import load_records
from adtally.schema import FACT_SCHEMA
from adtally.scratch import temporary_folder
from adtally.sources.filesystem import FileSystem
from adtally.sources.store import PartitionedStore

logger = logging.getLogger(__name__)

#: Fact schema extended with the batch that loaded each row.
BATCHED_FACT_SCHEMA = StructType(
    [*FACT_SCHEMA, StructField("batch_month", StringType())]
)


@dataclass(frozen=True)
class Backlog:
    """Deliveries to load, batched by arrival month. Each batch overwrites its date partitions.

    Attributes:
        records: Conformed records with ``received_at``.
        store: Target fact store.
        ledger_folder: Checkpoint folder with one marker file per completed batch. A batch that
            was written but not marked is rerun, which is safe because the write is idempotent.
    """

    records: DataFrame
    store: PartitionedStore
    ledger_folder: str

    def finished_months(self) -> list[str]:
        """Return the months that have a completion marker."""
        markers = FileSystem(self.store.spark).glob(f"{self.ledger_folder}/*.done")
        return [marker.rpartition("/")[2].removesuffix(".done") for marker in markers]

    def run(self) -> None:
        """Load all pending batches, oldest first."""
        for month, status in self.steps():
            logger.info("Batch %s is %s", month, status)

    def steps(self) -> Iterator[tuple[str, str]]:
        """Load pending batches, yielding ``(month, status)`` after each durable step."""
        pending_df = self.records.withColumn(
            "batch_month", extract_month_str(received_day())
        ).filter(~col("batch_month").isin(self.finished_months()))
        # Scan the input once and stage it by month, so each batch reads only its own partition.
        staging_folder = temporary_folder(self.store.spark)
        staging = PartitionedStore(
            self.store.spark, staging_folder, pending_df.schema, ("batch_month",)
        )
        staging.replace_partitions(pending_df, arranged=True)
        for month in staging.days():
            load_records(staging.read_days([month]).drop("received_at"), self.store)
            yield month, "written"
            FileSystem(self.store.spark).touch(f"{self.ledger_folder}/{month}.done")
            yield month, "recorded"
