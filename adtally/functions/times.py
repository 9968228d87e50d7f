"""Timestamp parsing and formatting. An instant is represented as Unix epoch seconds.

All expressions are independent of the session and system time zones.
"""

import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    rlike,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    try_to_timestamp,
    unix_seconds,
    unix_timestamp,
    when,
)

from adtally.schema import INVALID_DATE

SECONDS_PER_DAY = 24 * 60 * 60

# Regex for each supported datetime pattern field.
_FIELD_REGEXES = {
    "yyyy": r"(?!0000)\d{4}",
    "yy": r"\d\d",
    "MMM": r"[A-Za-z]{3}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
    "HH": r"\d\d",
    "H": r"\d\d?",
    "mm": r"\d\d",
    "ss": r"\d\d",
    "SSS": r"\d{1,3}",
    "SSSSSS": r"\d{1,6}",
    "SSSSSSSSS": r"\d{1,9}",
    "X": r"(?:Z|[+-]\d\d(?:\d\d)?)",
    "XXX": r"(?:Z|[+-]\d\d:\d\d)",
}
_PATTERN_TOKEN = re.compile(r"'(?P<quoted>[^']*)'|(?P<field>([A-Za-z])\3*)|.")
_ISO_DATE = "yyyy-MM-dd"
_ISO_TIME = re.compile(r"yyyy-MM-dd( |'T')HH:mm:ss(\.S+)?X*")


def pattern_to_regex(pattern: str) -> str:
    """Convert a datetime ``pattern`` to an anchored regex that matches its exact format."""

    def token_to_regex(token: re.Match) -> str:
        if token["field"] is None:
            return re.escape(token["quoted"] or token[0])
        if token["field"] not in _FIELD_REGEXES:
            raise ValueError(
                f"{token['field']!r} is not supported in time pattern {pattern!r}"
            )
        return _FIELD_REGEXES[token["field"]]

    return rf"\A{_PATTERN_TOKEN.sub(token_to_regex, pattern)}\z"


def _parse_with_pattern(text: Column | str, pattern: str) -> Column:
    # Default to UTC if there is no zone. ISO formats are cast, which is twice as fast as using a
    # formatter. In both cases, the regex check avoids an exception for each non-matching value.
    has_zone = pattern.endswith("X")
    zoned_text = text if has_zone else concat(text, lit("Z"))
    if pattern == _ISO_DATE:
        timestamp = try_to_timestamp(concat(text, lit(" 00:00:00Z")))
    elif _ISO_TIME.fullmatch(pattern):
        timestamp = try_to_timestamp(zoned_text)
    else:
        timestamp = try_to_timestamp(
            zoned_text, lit(pattern if has_zone else f"{pattern}X")
        )
    return when(rlike(text, lit(pattern_to_regex(pattern))), timestamp)


def parse_instant(text: Column | str, patterns: Sequence[str]) -> Column:
    """Parse ``text`` to epoch seconds using the first pattern that succeeds, or return null.

    The entire string must match. The time zone defaults to UTC and the time to midnight.
    """
    return unix_seconds(
        coalesce(*(_parse_with_pattern(text, pattern) for pattern in patterns))
    )


def timestamp_to_instant(timestamp: Column | str) -> Column:
    """Truncate a timestamp to epoch seconds. A timestamp without a zone is treated as UTC."""
    return unix_timestamp(timestamp)


def instant_to_timestamp(instant: Column | str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` holding the UTC time."""
    return timestamp_add("SECOND", instant, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def format_instant(instant: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return instant_to_timestamp(instant).cast("string")


def string_to_instant(timestamp_col: str) -> Column:
    """Convert a timestamp string column to epoch seconds; the inverse of ``format_instant``."""
    return timestamp_to_instant(col(timestamp_col).try_cast("timestamp_ntz"))


def extract_date_str(timestamp_col: Column | str) -> Column:
    """Extract ``yyyy-MM-dd`` from a timestamp string."""
    return substring_index(timestamp_col, " ", 1)


def extract_month_str(date_col: Column | str) -> Column:
    """Extract ``yyyy-MM`` from a date or timestamp string."""
    return substring(date_col, 1, 7)


def partition_day(timestamp_col: Column | str) -> Column:
    """Return the partition value for an event timestamp: its date, or ``invalid_date``."""
    return coalesce(extract_date_str(timestamp_col), lit(INVALID_DATE))


def partition_month(date_col: str) -> Column:
    """Return the month of a ``date_str``, passing ``invalid_date`` through unchanged."""
    return when(col(date_col) == INVALID_DATE, INVALID_DATE).otherwise(
        extract_month_str(date_col)
    )


def parse_partition_date(date_col: str) -> Column:
    """Parse a ``date_str`` as a date; ``invalid_date`` yields null."""
    return col(date_col).try_cast("date")


def week_start(date_col: str) -> Column:
    """Return the Monday on or before a ``date_str``, as a date."""
    return trunc(parse_partition_date(date_col), "week")


def received_time() -> Column:
    """Format ``received_at`` as ``yyyy-MM-dd HH:mm:ss``."""
    return format_instant(timestamp_to_instant("received_at"))


def received_date() -> Column:
    """Return the UTC date of ``received_at``."""
    return date_from_unix_date(
        floor(timestamp_to_instant("received_at") / SECONDS_PER_DAY)
    )


def received_day() -> Column:
    """Format the UTC date of ``received_at`` as ``yyyy-MM-dd``."""
    return received_date().cast("string")


def current_load_time() -> str:
    """Return the current UTC time. Used as a literal, it is stable across task retries."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
