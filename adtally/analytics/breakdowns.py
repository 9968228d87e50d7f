"""Totals by day, status and audience."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, get, grouping_id, lit, try_divide

from adtally.analytics.reports import totals_with_campaign_count
from adtally.functions.numbers import sum_partial_totals, sum_money, sum_metrics
from adtally.operators.filters import filter_known_clicks
from adtally.operators.lookup import join_on
from adtally.schema import CAMPAIGN_KEY, METRICS
from adtally.scratch import materialize

_PERFORMANCE_METRICS = ("spend", "clicks", "conversions")

# Aggregation levels of the region and age cube, indexed by grouping id.
_AUDIENCE_LEVELS = ["region_age", "region", "age", "all"]


def daily_vendor_kpis(facts: DataFrame) -> DataFrame:
    """Compute totals per day and vendor and derive ratios from them; division by 0 gives null."""
    daily_totals = totals_with_campaign_count(
        filter_known_clicks(facts), ["date_str", "vendor"], *METRICS
    )
    return daily_totals.withColumns(
        {
            "ctr": try_divide("total_clicks", "total_impressions"),
            "cost_per_click": try_divide("total_spend", "total_clicks"),
            "cost_per_thousand": try_divide(
                col("total_spend") * 1000, "total_impressions"
            ),
            "cost_per_conversion": try_divide("total_spend", "total_conversions"),
        }
    )


def totals_by_status(facts: DataFrame) -> DataFrame:
    """Compute totals per vendor and status, with each status's share of the vendor's spend."""
    status_totals = materialize(
        totals_with_campaign_count(
            filter_known_clicks(facts), ["vendor", "status"], *_PERFORMANCE_METRICS
        )
    )
    vendor_totals = status_totals.groupBy("vendor").agg(
        sum_money("total_spend").alias("vendor_spend")
    )
    return join_on(status_totals, vendor_totals, ["vendor"]).select(
        *status_totals.columns,
        try_divide("total_spend", "vendor_spend").alias("spend_share"),
    )


def totals_by_audience(facts: DataFrame) -> DataFrame:
    """Cube totals by region and age group, with ``level`` identifying the aggregation level."""
    audience_cols = ("region", "age_group")
    # Pre-aggregate by campaign because the cube expands each input row into four.
    campaign_totals = (
        filter_known_clicks(facts)
        .groupBy(*audience_cols, *CAMPAIGN_KEY)
        .agg(*sum_metrics(*_PERFORMANCE_METRICS))
    )
    return (
        campaign_totals.cube(*audience_cols)
        .agg(
            get(lit(_AUDIENCE_LEVELS), grouping_id().cast("int")).alias("level"),
            count_distinct(*CAMPAIGN_KEY).alias("campaigns"),
            *sum_partial_totals(*_PERFORMANCE_METRICS),
        )
        .select(
            "level",
            *audience_cols,
            "campaigns",
            *(f"total_{metric}" for metric in _PERFORMANCE_METRICS),
        )
    )
