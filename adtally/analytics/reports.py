"""The four standard reports and the cleaned facts they are built from."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, count, desc, desc_nulls_last

from adtally.functions.numbers import (
    amount_or_zero,
    count_or_zero,
    sum_partial_totals,
    to_cents,
    sum_metrics,
)
from adtally.operators.filters import undated, filter_known_clicks
from adtally.operators.ordering import with_position
from adtally.schema import METRICS, RECORD_COLUMNS


def fill_missing_metrics(facts: DataFrame) -> DataFrame:
    """Replace null and NaN metrics with 0."""
    filled_counts = {
        metric: count_or_zero(metric) for metric in METRICS if metric != "spend"
    }
    return facts.withColumns({**filled_counts, "spend": amount_or_zero("spend")})


def clean_facts(facts: DataFrame) -> DataFrame:
    """Return the report input rows: facts with known clicks, with missing metrics set to 0."""
    return fill_missing_metrics(filter_known_clicks(facts)).select(*RECORD_COLUMNS)


def totals_with_campaign_count(
    facts: DataFrame, group_cols: list[str], *metrics: str
) -> DataFrame:
    """Sum metrics per group and add the exact distinct id count as ``campaigns``.

    Pre-aggregating by campaign distributes skewed groups across tasks.
    """
    campaign_totals = facts.groupBy(*group_cols, "id").agg(*sum_metrics(*metrics))
    return campaign_totals.groupBy(*group_cols).agg(
        count("id").alias("campaigns"), *sum_partial_totals(*metrics)
    )


def totals_by_vendor(facts: DataFrame) -> DataFrame:
    """Aggregate spend, clicks and campaign counts per vendor."""
    report = totals_with_campaign_count(
        filter_known_clicks(facts), ["vendor"], "spend", "clicks"
    )
    return report.select("vendor", "total_spend", "total_clicks", "campaigns")


def totals_by_campaign(facts: DataFrame) -> DataFrame:
    """Aggregate spend, clicks and row counts per id and name, across vendors."""
    return (
        filter_known_clicks(facts)
        .groupBy("id", "name")
        .agg(*sum_metrics("spend", "clicks"), count("*").alias("rows"))
    )


def totals_by_day_vendor(facts: DataFrame) -> DataFrame:
    """Sum spend, clicks and conversions per vendor, name and full event timestamp (not date)."""
    return (
        filter_known_clicks(facts)
        .groupBy("event_timestamp", "vendor", "name")
        .agg(*sum_metrics("spend", "clicks", "conversions"))
    )


def count_of_invalid_dates(facts: DataFrame) -> DataFrame:
    """Count facts without a valid date per vendor, id and name."""
    return (
        filter_known_clicks(undated(facts))
        .groupBy("vendor", "id", "name")
        .agg(count("*").alias("rows"))
    )


def numbered_campaign_report(facts: DataFrame) -> DataFrame:
    """Return ``totals_by_campaign`` with a deterministic global ``position`` for pagination."""
    sort_order = [
        asc_nulls_last("id"),
        desc(to_cents("total_spend")),
        asc_nulls_last("name"),
    ]
    return with_position(totals_by_campaign(facts), sort_order)


@dataclass(frozen=True)
class Report:
    """A report definition and its sort columns, where a leading ``-`` means descending."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...]

    def sorted_rows(self, facts: DataFrame) -> DataFrame:
        """Build the report and sort it, with nulls last in either direction."""
        sort_order = (
            (
                desc_nulls_last(column[1:])
                if column.startswith("-")
                else asc_nulls_last(column)
            )
            for column in self.order
        )
        return self.build(facts).orderBy(*sort_order)


VENDOR_REPORT = Report(
    "totals_by_vendor", totals_by_vendor, ("-total_spend", "-total_clicks", "vendor")
)
CAMPAIGN_REPORT = Report(
    "totals_by_campaign", totals_by_campaign, ("id", "-total_spend", "name")
)
DAY_VENDOR_REPORT = Report(
    "totals_by_day_vendor", totals_by_day_vendor, ("event_timestamp", "vendor", "name")
)
INVALID_DATE_REPORT = Report(
    "count_of_invalid_dates", count_of_invalid_dates, ("vendor", "-rows", "id", "name")
)
STANDARD_REPORTS = (
    VENDOR_REPORT,
    CAMPAIGN_REPORT,
    DAY_VENDOR_REPORT,
    INVALID_DATE_REPORT,
)
