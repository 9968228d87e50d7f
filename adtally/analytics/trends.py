"""Daily and weekly trends in spend and clicks.

All windows run over daily or weekly aggregates rather than raw facts. Window partition size
is therefore bounded by the date range, even for a heavily skewed campaign or platform.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    first,
    median,
    rint,
    unix_date,
    when,
)

from adtally.functions.numbers import (
    amount_or_zero,
    is_finite,
    sum_partial_totals,
    sum_money,
    to_cents,
    sum_metrics,
)
from adtally.functions.times import parse_partition_date, week_start
from adtally.operators.filters import (
    filter_campaign_facts,
    filter_valid_dates,
    filter_known_clicks,
)
from adtally.schema import CAMPAIGN_KEY

_HALF_CENT = 0.005


def rolling_campaign_spend(facts: DataFrame) -> DataFrame:
    """Compute daily totals, rolling 7-day totals and cumulative spend per campaign."""
    daily_totals = (
        filter_campaign_facts(facts)
        .groupBy(*CAMPAIGN_KEY, "date_str")
        .agg(
            sum_money(amount_or_zero("spend")).alias("day_spend"),
            F.sum("clicks").alias("day_clicks"),
        )
    )
    cumulative_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy("day_number")
    rolling_window = cumulative_window.rangeBetween(-6, 0)
    return daily_totals.withColumn(
        "day_number", unix_date(parse_partition_date("date_str"))
    ).select(
        *daily_totals.columns,
        sum_money("day_spend", over=rolling_window).alias("spend_7d"),
        F.sum("day_clicks").over(rolling_window).alias("clicks_7d"),
        sum_money("day_spend", over=cumulative_window).alias("spend_to_date"),
    )


def weekly_platform_change(facts: DataFrame) -> DataFrame:
    """Compare each platform's weekly totals with those of the previous calendar week, if any."""
    weekly_totals = (
        filter_valid_dates(filter_known_clicks(facts))
        .groupBy("vendor", "platform", week_start("date_str").alias("week"))
        .agg(*sum_metrics("spend", "clicks"))
        .withColumn("day_number", unix_date("week"))
    )
    platform_window = Window.partitionBy("vendor", "platform")
    previous_week_window = platform_window.orderBy("day_number").rangeBetween(-7, -7)
    previous_spend = col("previous_spend")
    return weekly_totals.select(
        "vendor",
        "platform",
        col("week").cast("string").alias("week_start"),
        "total_spend",
        "total_clicks",
        first("total_spend").over(previous_week_window).alias("previous_spend"),
        first("total_clicks").over(previous_week_window).alias("previous_clicks"),
    ).withColumn(
        "spend_ratio",
        when(previous_spend > _HALF_CENT, col("total_spend") / previous_spend),
    )


def campaign_cohorts(facts: DataFrame) -> DataFrame:
    """Group campaigns into cohorts by first active week and compute weekly retention and spend."""
    campaign_weeks = (
        filter_campaign_facts(facts)
        .groupBy(*CAMPAIGN_KEY, week_start("date_str").alias("week"))
        .agg(*sum_metrics("spend"))
        .withColumn("cohort", F.min("week").over(Window.partitionBy(*CAMPAIGN_KEY)))
    )
    cohort_weeks = campaign_weeks.groupBy(
        "vendor",
        col("cohort").cast("string").alias("cohort_week"),
        (datediff("week", "cohort") / 7).cast("bigint").alias("weeks_since"),
    ).agg(count("*").alias("campaigns"), *sum_partial_totals("spend"))
    # Every campaign is active in its cohort's first week, so the maximum count is the cohort size.
    cohort_size = F.max("campaigns").over(Window.partitionBy("vendor", "cohort_week"))
    return cohort_weeks.withColumn("active_share", col("campaigns") / cohort_size)


def detect_daily_spend_spikes(
    facts: DataFrame, min_days: int = 14, mad_threshold: int = 6
) -> DataFrame:
    """Detect unusually high daily campaign spend, such as that caused by misreported units.

    A spike exceeds the campaign's median daily spend by more than ``mad_threshold`` times the
    median absolute deviation (MAD). Campaigns with fewer than ``min_days`` days or a MAD of 0
    are excluded because they have no usable baseline.
    """
    spend = when(is_finite("spend"), col("spend")).otherwise(0.0)
    campaign_window = Window.partitionBy(*CAMPAIGN_KEY)
    # Doubles represent whole, half and quarter cents exactly, so the comparison is exact.
    deviation = col("cents") - col("median")
    return (
        filter_campaign_facts(facts)
        .groupBy(*CAMPAIGN_KEY, "date_str")
        .agg(rint(to_cents(sum_money(spend)) * 100).alias("cents"))
        .withColumns(
            {
                "days": count("*").over(campaign_window),
                "median": median("cents").over(campaign_window),
            }
        )
        .filter(col("days") >= min_days)
        .withColumn("gap", median(F.abs(deviation)).over(campaign_window))
        .filter((col("gap") > 0) & (deviation > col("gap") * mad_threshold))
        .select(
            *CAMPAIGN_KEY,
            "date_str",
            (col("cents") / 100).alias("day_spend"),
            (col("median") / 100).alias("median_spend"),
            (col("gap") / 100).alias("typical_gap"),
        )
    )
