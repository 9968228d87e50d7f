"""Campaign history: latest state, status intervals and forward-filled attributes.

Facts can be heavily skewed towards one campaign, so no window runs over all of its rows.
Facts are first aggregated to one row per second. Each window partition then holds either one
campaign day (86,400 rows at most) or a few rows for each of the campaign's days.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from adtally.functions.times import extract_date_str
from adtally.operators.filters import filter_known_campaigns
from adtally.operators.lookup import look_up
from adtally.schema import CAMPAIGN_KEY, FACT_KEY, LABELS
from adtally.scratch import materialize

# The hash comes first so that sorting by this key uses numeric comparisons.
_CAMPAIGN_DAY_KEY = ("day_hash", "id", "day", "vendor")


def _filter_dated_campaign_facts(facts: DataFrame) -> DataFrame:
    """Filter to facts with a campaign id and a timestamp, and add ``day`` and ``day_hash``."""
    dated_facts = filter_known_campaigns(facts).filter(isnotnull("event_timestamp"))
    day = extract_date_str("event_timestamp")
    return dated_facts.withColumns({"day": day, "day_hash": xxhash64("id", day)})


def _latest_non_null(column: str) -> Column:
    """Return the latest non-null value. Null timestamps rank oldest; ties use the max value."""
    timestamped_value = when(isnotnull(column), struct("event_timestamp", column))
    return F.max(timestamped_value)[column].alias(column)


def get_latest_campaign_state(facts: DataFrame) -> DataFrame:
    """Return one row per campaign, taking each label's latest non-null value independently."""
    return (
        filter_known_campaigns(facts)
        .groupBy("id", "vendor")
        .agg(
            *(_latest_non_null(label) for label in LABELS),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
            count("*").alias("rows"),
        )
        .select(*CAMPAIGN_KEY, *LABELS, "first_seen", "last_seen", "rows")
    )


def _build_daily_status_intervals(facts: DataFrame) -> DataFrame:
    """Split each campaign day into status intervals, the last of which has a null ``valid_to``."""
    day_window = Window.partitionBy(*_CAMPAIGN_DAY_KEY)
    ordered_window = day_window.orderBy("valid_from")
    observations = (
        _filter_dated_campaign_facts(facts)
        .filter(isnotnull("status"))
        .groupBy(*_CAMPAIGN_DAY_KEY, col("event_timestamp").alias("valid_from"))
        .agg(F.max("status").alias("status"))
    )
    interval_starts = observations.withColumns(
        {
            "place": row_number().over(ordered_window),
            "moments": count("*").over(day_window),
            "previous": lag("status").over(ordered_window),
        }
    ).filter(~equal_null("status", "previous"))
    next_start_row = coalesce(lead("place").over(ordered_window), col("moments") + 1)
    return interval_starts.select(
        *CAMPAIGN_KEY,
        "valid_from",
        lead("valid_from").over(ordered_window).alias("valid_to"),
        "status",
        (next_start_row - col("place")).alias("observations"),
        (col("place") == 1).alias("opens_day"),
    )


def campaign_status_history(facts: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 status intervals per campaign; the last has a null ``valid_to``.

    If a campaign has several statuses at the same timestamp, the maximum is used.
    """
    daily_intervals = materialize(_build_daily_status_intervals(facts))
    # Only the first and last intervals of a day can merge with those of another day.
    is_day_boundary = col("opens_day") | isnull("valid_to")
    campaign_window = Window.partitionBy("id", "vendor").orderBy("valid_from")
    is_continuation = col("opens_day") & equal_null(
        "status", lag("status").over(campaign_window)
    )
    merged_intervals = (
        daily_intervals.filter(is_day_boundary)
        .withColumns(
            {
                "continues": is_continuation,
                "valid_to": coalesce(
                    "valid_to", lead("valid_from").over(campaign_window)
                ),
            }
        )
        .withColumn("period", count_if(~col("continues")).over(campaign_window))
        .groupBy("id", "vendor", "period", "status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("observations").alias("observations"),
        )
    )
    return (
        daily_intervals.filter(~is_day_boundary)
        .drop("opens_day")
        .unionByName(merged_intervals.drop("period"))
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _missing_label_flags(labels: Sequence[str]) -> list[Column]:
    return [bool_or(isnull(label)).alias(f"lacks_{label}") for label in labels]


def _find_days_to_fill(dated_facts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Find campaign days with potentially fillable nulls, and the last values from prior days."""
    prior_days_window = (
        Window.partitionBy("id", "vendor")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_values = {
        f"earlier_{label}": last(label, True).over(prior_days_window)
        for label in labels
    }
    fill_conditions = (
        col(f"lacks_{label}") & isnotnull(coalesce(label, f"earlier_{label}"))
        for label in labels
    )
    return (
        dated_facts.groupBy(*_CAMPAIGN_DAY_KEY)
        .agg(*map(_latest_non_null, labels), *_missing_label_flags(labels))
        .withColumns(prior_values)
        .filter(_any_of(fill_conditions))
        .select(*CAMPAIGN_KEY, "day", *prior_values)
    )


def _get_forward_fill_values(facts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return ``known_<label>`` values for each fact key with a null label that can be filled."""
    dated_facts = _filter_dated_campaign_facts(facts)
    intraday_window = Window.partitionBy(*_CAMPAIGN_DAY_KEY).orderBy("event_timestamp")
    fill_values = {
        f"known_{label}": coalesce(
            last(label, True).over(intraday_window), f"earlier_{label}"
        )
        for label in labels
    }
    fill_conditions = (
        col(f"lacks_{label}") & isnotnull(f"known_{label}") for label in labels
    )
    return (
        look_up(
            dated_facts,
            _find_days_to_fill(dated_facts, labels),
            [*CAMPAIGN_KEY, "day"],
            "inner",
        )
        .groupBy(
            *_CAMPAIGN_DAY_KEY,
            "event_timestamp",
            *(f"earlier_{label}" for label in labels),
        )
        .agg(
            *(F.max(label).alias(label) for label in labels),
            *_missing_label_flags(labels),
        )
        .withColumns(fill_values)
        .filter(_any_of(fill_conditions))
        .select(*FACT_KEY, *fill_values)
    )


def fill_missing_attributes(
    facts: DataFrame, labels: Sequence[str] = ("name", "platform", "status")
) -> DataFrame:
    """Forward-fill null labels with the campaign's last value at or before the fact's timestamp.

    Adds ``filled``, the number of values filled per row. Facts with a null id or timestamp are
    neither filled nor used as a source of fill values.
    """
    fill_flags = (isnull(label) & isnotnull(f"known_{label}") for label in labels)
    return (
        look_up(facts, _get_forward_fill_values(facts, labels), FACT_KEY)
        .withColumn("filled", sum(flag.cast("bigint") for flag in fill_flags))
        .withColumns({label: coalesce(label, f"known_{label}") for label in labels})
        .select(*facts.columns, "filled")
    )
