"""Numeric parsing and aggregation. Invalid strings become null regardless of ANSI mode."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    rint,
    rlike,
    substring_index,
    trim,
    when,
)

# Validating the format before casting rejects Java-only literals, such as "5d", and avoids
# the cost of an exception for every invalid value.
_COUNT_REGEX = r"\A\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_AMOUNT_REGEX = r"(?i)\A\s*+(?:[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|infinity|inf)|nan)\s*+\z"

_MICROS_PER_DOLLAR = 1e6
_MAX_EXACT_AMOUNT = 1e9


def parse_count(text: Column | str) -> Column:
    """Parse a count, truncating fractions. Exponents, invalid input and overflow yield null."""
    integer_part = substring_index(text, ".", 1)
    return when(rlike(text, lit(_COUNT_REGEX)), integer_part.try_cast("bigint"))


def parse_amount(text: Column | str) -> Column:
    """Parse a decimal number, NaN or infinity. Currency symbols and separators yield null."""
    return when(rlike(text, lit(_AMOUNT_REGEX)), trim(text).try_cast("double"))


def is_finite(amount: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(amount) < float("inf")


def nan_to_null(amount: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(amount, lit(None))


def count_or_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return coalesce(count, lit(0))


def amount_or_zero(amount: Column | str) -> Column:
    """Replace a null or NaN amount with 0."""
    return coalesce(nan_to_null(amount), lit(0.0))


def sum_money(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum dollar amounts so that the total does not depend on row order or partitioning.

    Whole micros (millionths of a dollar) sum exactly in a double, up to totals of nine billion
    dollars; beyond that the sum has normal floating-point accuracy. The remainder after rounding
    to micros, including infinities, is summed separately and is exactly 0 for typical amounts.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    in_exact_range = F.abs(amount) < _MAX_EXACT_AMOUNT
    micros = when(in_exact_range, rint(amount * _MICROS_PER_DOLLAR)).otherwise(0.0)
    micros_sum = F.sum(micros)
    remainder_sum = F.sum(amount - micros / _MICROS_PER_DOLLAR)
    if over is not None:
        micros_sum = micros_sum.over(over)
        remainder_sum = remainder_sum.over(over)
    return micros_sum / _MICROS_PER_DOLLAR + remainder_sum


def sum_counts(count: Column | str) -> Column:
    """Sum counts exactly as decimals, then cast the total to double to avoid overflow."""
    count = col(count) if isinstance(count, str) else count
    return F.sum(count.cast("decimal(28,0)")).cast("double")


def sum_metrics(*metrics: str) -> list[Column]:
    """Sum each metric into ``total_<metric>``, treating null and NaN as 0."""

    def sum_metric(metric: str) -> Column:
        if metric == "spend":
            return sum_money(amount_or_zero(metric))
        return F.sum(count_or_zero(metric))

    return [sum_metric(metric).alias(f"total_{metric}") for metric in metrics]


def sum_partial_totals(*metrics: str) -> list[Column]:
    """Sum pre-aggregated ``total_<metric>`` columns."""
    return [
        (sum_money if metric == "spend" else F.sum)(f"total_{metric}").alias(
            f"total_{metric}"
        )
        for metric in metrics
    ]


def to_cents(amount: Column | str) -> Column:
    """Round a dollar amount to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2)
