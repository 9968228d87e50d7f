"""Forecast each campaign's daily clicks.

A forecast is the campaign's level times a day-of-week seasonal factor shared by all campaigns.
The level is the median of recent deseasonalized daily clicks, since the median minimizes
absolute error and is robust to misreported days. Days before a campaign started are excluded,
except to pad the window to its minimum length.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    rint,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from adtally.functions.numbers import count_or_zero
from adtally.functions.times import parse_partition_date
from adtally.operators.filters import filter_campaign_facts
from adtally.schema import CAMPAIGN_KEY
from adtally.scratch import materialize

_LOOKBACK_DAYS = 28

# Minimum window length, so that a single isolated fact cannot determine a campaign's level.
_MIN_DAYS = 7


def _daily_clicks(facts: DataFrame, start: date, days: int) -> DataFrame:
    """Return one row per recently active campaign, with ``clicks`` keyed by days from ``start``."""
    end_date = start + timedelta(days - 1)
    offset = datediff(parse_partition_date("date_str"), lit(start))
    # Clamp earlier days to this offset: they only indicate that the campaign had already started.
    min_offset = -_LOOKBACK_DAYS - 1
    day = col("day")
    is_recent = day.between(-_LOOKBACK_DAYS, -1)
    return (
        filter_campaign_facts(facts)
        .filter(col("date_str") <= end_date.isoformat())
        .groupBy(*CAMPAIGN_KEY, greatest(offset, lit(min_offset)).alias("day"))
        .agg(F.sum(when(offset > min_offset, col("clicks"))).alias("day_clicks"))
        .groupBy("id", "vendor")
        .agg(
            map_from_entries(collect_list(struct(day, "day_clicks"))).alias("clicks"),
            F.min(day).alias("first_day"),
            count_if(is_recent).alias("recent_days"),
            F.sum(when(is_recent, col("day_clicks"))).alias("recent_clicks"),
        )
        .filter(col("recent_days") > 0)
    )


def _weekday_seasonality(campaigns: DataFrame) -> list[float]:
    """Return seven seasonal factors with a mean of 1, weighting each reported day equally."""
    relative_clicks = col("value") * col("recent_days") / col("recent_clicks")
    thousandths = rint(least(relative_clicks, lit(_LOOKBACK_DAYS)) * 1000)
    weekday_totals = dict(
        campaigns.filter(col("recent_clicks") > 0)
        .select("*", explode("clicks"))
        .filter(col("key").between(-_LOOKBACK_DAYS, -1) & (col("value") > 0))
        .groupBy(pmod("key", lit(7)))
        .agg(F.sum(thousandths) / 1000)
        .collect()
    )
    smoothed = [weekday_totals.get(weekday, 0) + 1 for weekday in range(7)]
    return [7 * weight / sum(smoothed) for weight in smoothed]


def forecast_daily_clicks(facts: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Forecast ``days`` days from ``start`` for campaigns active in the preceding 28 days.

    Each row also includes the actual clicks, if any, and the simple 28-day mean as a
    baseline. Facts dated on or after ``start`` do not affect the forecast.
    """
    campaigns = materialize(_daily_clicks(facts, start, days))
    seasonality = lit(_weekday_seasonality(campaigns))

    def get_clicks(day: Column) -> Column:
        return count_or_zero(try_element_at("clicks", day))

    def get_factor(day: Column) -> Column:
        return get(seasonality, pmod(day, lit(7)))

    n_days = least(greatest(-col("first_day"), lit(_MIN_DAYS)), lit(_LOOKBACK_DAYS))
    deseasonalized = transform(
        sequence(-n_days, lit(-1)), lambda day: get_clicks(day) / get_factor(day)
    )
    middle_sum = get("sorted", shiftright(n_days - 1, 1)) + get(
        "sorted", shiftright(n_days, 1)
    )
    day = col("day")
    return (
        campaigns.withColumn("sorted", sort_array(deseasonalized))
        .withColumn("level", greatest(middle_sum / 2, lit(0.0)))
        .withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .select(
            *CAMPAIGN_KEY,
            date_add(lit(start), day).cast("string").alias("date_str"),
            get_clicks(day).alias("actual_clicks"),
            (col("recent_clicks") / _LOOKBACK_DAYS).alias("baseline_clicks"),
            (col("level") * get_factor(day)).alias("forecast_clicks"),
        )
    )
