"""Streaming queries that maintain reports. None uses a watermark, so late records are not dropped."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    isnotnull,
    lit,
    substring_index,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from adtally.functions.numbers import amount_or_zero, sum_partial_totals, sum_money
from adtally.functions.times import (
    extract_month_str,
    partition_month,
    string_to_instant,
    instant_to_timestamp,
)
from adtally.jobs.merge import find_keys_to_upsert
from adtally.operators.balances import (
    balances_to_totals,
    build_balance_schema,
    facts_to_balances,
    merge_balances,
    negate_balances,
)
from adtally.operators.conform import union_by_name
from adtally.operators.filters import filter_known_campaigns, filter_known_clicks
from adtally.operators.lookup import join_on
from adtally.quality.dates import LATE_AFTER_SECONDS
from adtally.schema import CAMPAIGN_KEY
from adtally.session import cached
from adtally.sources.store import (
    Change,
    PartitionedStore,
    apply_atomically,
    collect_distinct_days,
    recover_committed_changes,
)
from adtally.streaming.runner import StreamRunner
from adtally.streaming.stores import RECEIVED_SCHEMA

_VENDOR_TOTALS_SCHEMA = "vendor string, total_spend double, total_clicks bigint, campaigns bigint, batch bigint"
_HOURLY_TOTALS_SCHEMA = (
    "platform string, hour_start string, records bigint, total_clicks bigint, total_spend double,"
    " late_records bigint, late_spend double, month string"
)
_PLATFORM_HOUR_KEY = ("platform", "hour_start")
_VENDOR_DAY_KEY = ("vendor", "date_str")


@dataclass(frozen=True)
class VendorTotals:
    """Spend, clicks and the exact distinct campaign count per vendor, from a stream of facts.

    Streaming state is only used to deduplicate campaigns. Each batch adds its deltas to the
    previous report version and writes a new one, so readers always see a complete snapshot.
    """

    spark: SparkSession
    folder: str

    @property
    def _versions(self) -> PartitionedStore:
        schema = StructType.fromDDL(_VENDOR_TOTALS_SCHEMA)
        return PartitionedStore(self.spark, self.folder, schema, ("batch",))

    def start(self, facts: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the query that maintains the report."""
        eligible_facts = filter_known_clicks(facts)
        metrics = eligible_facts.select(
            "vendor",
            amount_or_zero("spend").alias("total_spend"),
            col("clicks").alias("total_clicks"),
        )
        new_campaigns = (
            filter_known_campaigns(eligible_facts)
            .select(*CAMPAIGN_KEY)
            .dropDuplicates()
        )
        deltas = union_by_name(
            [metrics, new_campaigns.select("vendor", lit(1).alias("campaigns"))]
        )
        return runner.start(deltas.fillna(0), self._add_batch)

    def read(self) -> DataFrame:
        """Read the latest published version of the report."""
        versions = self._versions
        return versions.read_days(sorted(versions.days(), key=int)[-1:]).drop("batch")

    def _add_batch(self, deltas: DataFrame, batch_id: int) -> None:
        versions = self._versions
        versions.replace_partitions(
            union_by_name([deltas, versions.read_days([str(batch_id - 1)])])
            .groupBy("vendor")
            .agg(
                *sum_partial_totals("spend", "clicks"),
                F.sum("campaigns").alias("campaigns"),
            )
            .withColumn("batch", lit(batch_id))
        )


@dataclass(frozen=True)
class HourlyPlatformTotals:
    """Totals per platform and event hour, with late records counted separately.

    Lateness is based on each record's ``received_at``, so it does not depend on batching.
    A batch emits only the hours it updates, which are upserted into their month partitions.
    """

    spark: SparkSession
    folder: str

    @property
    def _table(self) -> PartitionedStore:
        schema = StructType.fromDDL(_HOURLY_TOTALS_SCHEMA)
        return PartitionedStore(self.spark, self.folder, schema, ("month",))

    def start(self, records: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the query that maintains the totals."""
        return runner.start(self._aggregate(records), self._merge, "update")

    def read(self) -> DataFrame:
        """Read the published totals."""
        return self._table.read().drop("month")

    def _merge(self, hourly_totals: DataFrame, _: int) -> None:
        table = self._table
        table.finish_changes()
        with cached(
            hourly_totals.withColumn("month", extract_month_str("hour_start"))
        ) as batch:
            # Filtering out undated records any earlier would make Spark parse each timestamp twice.
            updates = batch.filter(isnotnull("hour_start"))
            existing = table.read_days(collect_distinct_days(updates, "month"))
            unchanged = join_on(
                existing,
                updates.select(*_PLATFORM_HOUR_KEY),
                _PLATFORM_HOUR_KEY,
                "anti",
            )
            table.apply(Change(union_by_name([updates, unchanged])))

    @staticmethod
    def _aggregate(stream: DataFrame) -> DataFrame:
        def value_or_zero(condition: Column, value: Column) -> Column:
            return when(condition, value).otherwise(0)

        deadline = instant_to_timestamp(
            string_to_instant("event_timestamp") + LATE_AFTER_SECONDS
        )
        hour_start = concat(substring_index("event_timestamp", ":", 1), lit(":00:00"))
        is_late = col("late")
        spend = amount_or_zero("spend")
        return (
            filter_known_clicks(stream)
            .withColumn("late", col("received_at") > deadline)
            .groupBy("platform", hour_start.alias("hour_start"))
            .agg(
                count_if(~is_late).alias("records"),
                F.sum(value_or_zero(~is_late, col("clicks"))).alias("total_clicks"),
                sum_money(value_or_zero(~is_late, spend)).alias("total_spend"),
                count_if(is_late).alias("late_records"),
                sum_money(value_or_zero(is_late, spend)).alias("late_spend"),
            )
        )


@dataclass(frozen=True)
class RestatedDailyTotals:
    """Daily totals in which a correction replaces a record's earlier metrics.

    A log partitioned by day holds every record version that was ever current. Each batch looks up
    its keys in the log, appends new and superseding records, adds their metrics to the totals and
    subtracts those of the superseded versions. The log and totals are updated atomically, and
    retrying a batch is a no-op.
    """

    spark: SparkSession
    records_folder: str
    totals_folder: str

    @property
    def _totals(self) -> PartitionedStore:
        schema = build_balance_schema([*_VENDOR_DAY_KEY, "month"])
        return PartitionedStore(self.spark, self.totals_folder, schema, ("month",))

    def start(self, records: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the query that maintains the totals."""
        return runner.start(records, lambda batch, _: self.restate(batch))

    def restate(self, records: DataFrame) -> None:
        """Ingest conformed records with ``received_at`` and publish totals for the affected days."""
        log_store = PartitionedStore(self.spark, self.records_folder, RECEIVED_SCHEMA)
        totals_store = self._totals
        recover_committed_changes(log_store, totals_store)
        with cached(records) as batch:
            upserts = find_keys_to_upsert(batch, log_store)
        new_records = upserts.select("new.*")
        old_records = upserts.select("old.*")
        month = partition_month("date_str").alias("month")
        if months := collect_distinct_days(new_records.select(month), "month"):
            additions = facts_to_balances(new_records, _VENDOR_DAY_KEY)
            retractions = negate_balances(
                facts_to_balances(old_records, _VENDOR_DAY_KEY)
            )
            restated = merge_balances(
                _VENDOR_DAY_KEY, totals_store.read_days(months), additions, retractions
            )
            apply_atomically(
                (log_store, Change(added=new_records)),
                (totals_store, Change(restated.select("*", month), days=months)),
            )

    def read(self) -> DataFrame:
        """Read the published totals for each vendor and day with at least one contributing record."""
        return balances_to_totals(
            self._totals.read(), _VENDOR_DAY_KEY
        ).withColumnRenamed("rows", "facts")
