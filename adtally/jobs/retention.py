"""Archive expired date partitions while keeping their totals available for reporting."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from adtally.functions.numbers import sum_partial_totals, sum_metrics
from adtally.functions.times import partition_month
from adtally.operators.filters import filter_known_clicks
from adtally.schema import INVALID_DATE
from adtally.sources.store import (
    Change,
    PartitionedStore,
    apply_atomically,
    recover_committed_changes,
)

_GROUP_COLUMNS = ("month", "vendor", "id", "name")
_METRICS = ("spend", "clicks", "conversions")
_TOTALS_SCHEMA = (
    "month string, vendor string, id string, name string, rows bigint, total_spend double,"
    " total_clicks bigint, total_conversions bigint"
)


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Count rows and sum metrics by month, vendor, id and name for facts with known clicks."""
    return (
        filter_known_clicks(facts)
        .withColumn("month", partition_month("date_str"))
        .groupBy(*_GROUP_COLUMNS)
        .agg(count("*").alias("rows"), *sum_metrics(*_METRICS))
    )


@dataclass(frozen=True)
class ColdStorage:
    """Archive of expired facts in ``<folder>/facts`` and monthly totals in ``<folder>/totals``."""

    store: PartitionedStore
    folder: str

    @property
    def facts(self) -> PartitionedStore:
        """The archived facts, with the same schema and partitioning as the source store."""
        return replace(self.store, path=f"{self.folder}/facts")

    @property
    def _totals(self) -> PartitionedStore:
        schema = StructType.fromDDL(_TOTALS_SCHEMA)
        return PartitionedStore(
            self.store.spark, f"{self.folder}/totals", schema, ("month",)
        )

    def expire(self, cutoff_date: date) -> None:
        """Archive all partitions before ``cutoff_date``. Undated facts never expire.

        The store, the archive and its totals are updated atomically, so an interrupted run is safe
        to retry. Late-arriving facts for an expired date are archived by the next run.

        Raises:
            RuntimeError: If the copied and source row counts differ. The store is left unchanged.
        """
        recover_committed_changes(self.facts, self._totals, self.store)
        cutoff_str = cutoff_date.isoformat()
        expired_days = [
            day for day in self.store.days() if day < cutoff_str and day != INVALID_DATE
        ]
        if not expired_days:
            return
        expired_df = self.store.read_days(expired_days)

        def verify_row_count(staged_df: DataFrame) -> None:
            if staged_df.count() != expired_df.count():
                raise RuntimeError(
                    f"The expired facts of {self.store.path} were not all copied"
                )

        apply_atomically(
            (self.facts, Change(added=expired_df, verify=verify_row_count)),
            (self._totals, Change(added=monthly_totals(expired_df))),
            (self.store, Change(days=expired_days)),
        )

    def report(self) -> DataFrame:
        """Return ``monthly_totals`` for the full history without scanning archived facts."""
        recover_committed_changes(self.facts, self._totals, self.store)
        archived_totals = self._totals.read().groupBy(*_GROUP_COLUMNS)
        archived_totals = archived_totals.agg(
            F.sum("rows").alias("rows"), *sum_partial_totals(*_METRICS)
        )
        current_totals = monthly_totals(self.store.read())
        return archived_totals.select(lit(True).alias("archived"), "*").unionByName(
            current_totals.withColumn("archived", lit(False))
        )
