"""Checks for invalid or ambiguous dates, late-arriving records and reporting gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    isnull,
    trim,
    when,
)

from adtally.feeds import CAMPAIGN_FEED, NETWORK_FEED, Feed
from adtally.functions.times import (
    parse_partition_date,
    extract_date_str,
    timestamp_to_instant,
    pattern_to_regex,
    parse_instant,
    received_day,
    string_to_instant,
    format_instant,
)
from adtally.operators.conform import conform
from adtally.operators.filters import (
    filter_valid_dates,
    filter_known_campaigns,
    undated,
)
from adtally.operators.quantiles import exact_percentiles
from adtally.scratch import materialize

#: A record is late if it arrives more than this many seconds after its event.
LATE_AFTER_SECONDS = 48 * 60 * 60

# Fallback formats, tried in order, for timestamps that a load rejects but that still give a date.
_RECOVERY_PATTERNS = tuple(
    dict.fromkeys(
        [
            *CAMPAIGN_FEED.time_patterns,
            *NETWORK_FEED.time_patterns,
            "yyyy-MM-dd'T'HH:mm:ss",
            "yyyy-MM-dd'T'HH:mm:ssXXX",
            "yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSS",
            "yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSSXXX",
            "yyyy-M-d",
            "M/d/yyyy",
            "dd.MM.yyyy",
            "yyyyMMdd",
        ]
    )
)
_EPOCH_SECONDS_REGEX = r"\A\d{10}\z"
_MONTH_FIRST = "MM-dd-yyyy"
_DAY_FIRST = "dd-MM-yyyy"


def _first_raw_value(feed: Feed, column: str) -> Column:
    """Return the first non-null source value for a fact column, before any conversion."""
    return coalesce(*feed.sources[column])


def conform_with_raw_time(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Conform records, keeping ``received_at`` and the unparsed event time as ``raw_time``."""
    with_raw_time = deliveries.withColumn(
        "raw_time", _first_raw_value(feed, "event_timestamp")
    )
    return conform(with_raw_time, feed, keep=["raw_time", "received_at"])


def find_undated_records(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Return records whose event time is missing or unparseable, along with their ``raw_time``."""
    return undated(conform_with_raw_time(deliveries, feed))


def parse_time_lenient(raw_time: str) -> Column:
    """Parse a fallback format or epoch seconds into a UTC string with second precision."""
    trimmed = trim(raw_time)
    epoch_seconds = when(
        trimmed.rlike(_EPOCH_SECONDS_REGEX), trimmed.try_cast("bigint")
    )
    return format_instant(
        coalesce(parse_instant(trimmed, _RECOVERY_PATTERNS), epoch_seconds)
    )


def recover_days(records: DataFrame) -> DataFrame:
    """Recover dates by lenient parsing (``parsed``), or else use the arrival date (``default``)."""
    return records.withColumn(
        "_day", extract_date_str(parse_time_lenient("raw_time"))
    ).select(
        "vendor",
        "id",
        "raw_time",
        coalesce("_day", received_day()).alias("date_str"),
        when(isnull("_day"), "default").otherwise("parsed").alias("method"),
    )


def find_ambiguous_dates(
    deliveries: DataFrame, feed: Feed = CAMPAIGN_FEED
) -> DataFrame:
    """Find dates that parse as both month-first and day-first, and pick the one closer to arrival.

    A load parses them as month-first, so a record is flagged ``misfiled`` if day-first is closer.
    """

    def parse_date(pattern: str) -> Column:
        return extract_date_str(format_instant(parse_instant("raw_time", [pattern])))

    def days_from_arrival(date_col: str) -> Column:
        return F.abs(
            datediff(
                parse_partition_date(date_col), parse_partition_date("received_day")
            )
        )

    is_misfiled = days_from_arrival("day_first") < days_from_arrival("month_first")
    return (
        deliveries.select(
            _first_raw_value(feed, "id").alias("id"),
            _first_raw_value(feed, "event_timestamp").alias("raw_time"),
            received_day().alias("received_day"),
        )
        .filter(col("raw_time").rlike(pattern_to_regex(_MONTH_FIRST)))
        .withColumns(
            {
                "month_first": parse_date(_MONTH_FIRST),
                "day_first": parse_date(_DAY_FIRST),
            }
        )
        .filter(col("month_first") != col("day_first"))
        .withColumns(
            {
                "likely_day": when(is_misfiled, col("day_first")).otherwise(
                    col("month_first")
                ),
                "misfiled": is_misfiled,
            }
        )
    )


def delivery_lag(records: DataFrame) -> DataFrame:
    """Compute exact event-to-arrival lag statistics, in seconds, per vendor and date."""
    group_cols = ["vendor", "date_str"]
    lag = col("lag")
    lag_seconds = timestamp_to_instant("received_at") - string_to_instant(
        "event_timestamp"
    )
    lags = filter_valid_dates(
        materialize(records.groupBy(*group_cols, lag_seconds.alias("lag")).count())
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    summary = lags.groupBy(*group_cols).agg(
        F.sum("count").alias("records"),
        count_records_where(lag > LATE_AFTER_SECONDS).alias("late_records"),
        count_records_where(lag < 0).alias("future_records"),
        F.max(lag).alias("max_lag"),
    )
    percentiles = exact_percentiles(
        lags, group_cols, "lag", "count", {"median_lag": 50, "p95_lag": 95}
    )
    return summary.join(percentiles, group_cols).select(
        *group_cols,
        "records",
        "late_records",
        "future_records",
        "median_lag",
        "p95_lag",
        "max_lag"
    )


def find_missing_report_days(
    facts: DataFrame, vendor: str = NETWORK_FEED.vendor
) -> DataFrame:
    """Find the gaps between consecutive reported dates for each of a vendor's ids."""
    previous_day = F.lag("day").over(Window.partitionBy("id").orderBy("day"))
    return (
        filter_known_campaigns(filter_valid_dates(facts))
        .filter(col("vendor") == vendor)
        .select("id", parse_partition_date("date_str").alias("day"))
        .distinct()
        .withColumn("previous", previous_day)
        .select(
            "id",
            date_add("previous", 1).cast("string").alias("gap_start"),
            date_sub("day", 1).cast("string").alias("gap_end"),
            (datediff("day", "previous") - 1).cast("bigint").alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )
