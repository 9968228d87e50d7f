"""Sessionize campaign records into flights: runs of records with no gap longer than 24 hours.

An arbitrarily late record may extend a flight or merge two, so a session window could never
close and would write all flights after every batch. Instead, the flights table serves as the
state. It is partitioned by the month in which a flight ends, and each batch rewrites only the
partitions it can affect.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, floor, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adtally.functions.times import (
    SECONDS_PER_DAY,
    extract_month_str,
    string_to_instant,
    format_instant,
)
from adtally.operators.conform import union_by_name
from adtally.operators.filters import filter_known_campaigns
from adtally.session import cached
from adtally.sources.store import Change, PartitionedStore
from adtally.streaming.runner import StreamRunner

_MAX_GAP_SECONDS = SECONDS_PER_DAY
_MAX_RANGES = 24

_FLIGHT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("first", LongType()),
        StructField("last", LongType()),
        StructField("records", LongType()),
        StructField("batch", LongType()),
        StructField("end_month", StringType()),
    ]
)


def _aggregate_daily_spans(records: DataFrame) -> DataFrame:
    """Aggregate records to one span per campaign and day; gaps within a day never split a flight."""
    return (
        filter_known_campaigns(records)
        .select("id", string_to_instant("event_timestamp").alias("instant"))
        .groupBy("id", floor(col("instant") / SECONDS_PER_DAY).alias("day"))
        .agg(
            F.min("instant").alias("first"),
            F.max("instant").alias("last"),
            count("*").alias("records"),
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each campaign's spans (at most two per day) that overlap or are within the maximum gap."""
    campaign_window = Window.partitionBy("id").orderBy("first", "last")
    max_previous_end = F.max("last").over(
        campaign_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", col("first") - max_previous_end > _MAX_GAP_SECONDS
        )
        .withColumn("flight", count_if("after_pause").over(campaign_window))
        .groupBy("id", "flight")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("records").alias("records"),
        )
        .withColumn("end_month", _format_month("last"))
    )


def _format_month(instant_col: str) -> Column:
    return extract_month_str(format_instant(instant_col))


def _find_affected_months(spans: DataFrame, flights: DataFrame) -> set[str]:
    """Return the months of the spans and the end months of flights they may merge with."""
    bound_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    month_bounds = sorted(
        spans.groupBy(_format_month("last")).agg(*bound_aggs).collect()
    )
    # Parquet statistics let this filter skip the files of all other months. With many months,
    # adjacent ones share a range to keep the predicate small.
    range_predicates = (
        (col("first") <= group[-1].last + _MAX_GAP_SECONDS)
        & (col("last") >= group[0].first - _MAX_GAP_SECONDS)
        for group in batched(month_bounds, len(month_bounds) // _MAX_RANGES + 1)
    )
    candidates = flights.filter(reduce(operator.or_, range_predicates, lit(False)))
    return {
        row[0]
        for row in [*month_bounds, *candidates.select("end_month").distinct().collect()]
    }


@dataclass(frozen=True)
class CampaignFlights:
    """A flights table in ``folder``, maintained by a single streaming query and its checkpoint."""

    spark: SparkSession
    folder: str

    @property
    def _table(self) -> PartitionedStore:
        return PartitionedStore(self.spark, self.folder, _FLIGHT_SCHEMA, ("end_month",))

    def start(self, records: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start or resume the query on a stream of conformed records."""
        return runner.start(records.select("id", "event_timestamp"), self._add_batch)

    def read(self) -> DataFrame:
        """Read all flights, including those that may still be active."""
        return filter_known_campaigns(self._table.read()).select(
            "id",
            format_instant("first").alias("flight_start"),
            format_instant("last").alias("flight_end"),
            "records",
        )

    def _add_batch(self, records: DataFrame, batch_id: int) -> None:
        self._table.finish_changes()
        existing = self._table.read()
        if not existing.filter(col("batch") == batch_id).isEmpty():
            return
        with cached(_aggregate_daily_spans(records)) as all_spans:
            spans = all_spans.filter(isnotnull("day"))
            months = sorted(_find_affected_months(spans, existing))
            flights = _merge_spans(
                union_by_name(
                    [spans, filter_known_campaigns(self._table.read_days(months))]
                )
            )
            # One marker row with a null id per month makes batch retries idempotent. It also
            # forces an overwrite of any partition whose flights now all end in a later month.
            batch_markers = self.spark.range(1).select(
                explode(lit(months).cast("array<string>")).alias("end_month"),
                lit(batch_id).cast("bigint").alias("batch"),
            )
            self._table.apply(Change(union_by_name([flights, batch_markers])))
