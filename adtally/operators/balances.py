"""Incremental aggregates (balances) that support exact retraction of facts.

Regular spend is summed as a decimal. Infinite or oversized amounts are excluded from the sum:
their facts are grouped into a separate balance per amount and tracked by row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.types import StructType

from adtally.functions.numbers import amount_or_zero, count_or_zero
from adtally.operators.conform import union_by_name
from adtally.operators.filters import filter_known_clicks

_MEASURE_TYPES = {
    "rows": "bigint",
    "clicks": "decimal(38,0)",
    "conversions": "decimal(38,0)",
    "spend": "decimal(38,15)",
}
_MAX_REGULAR_VALUE = 1e12


def build_balance_schema(keys: Sequence[str]) -> StructType:
    """Return the balance schema, with ``keys`` as string columns."""
    columns = (
        dict.fromkeys(keys, "string") | {"outsized_spend": "double"} | _MEASURE_TYPES
    )
    return StructType.fromDDL(
        ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
    )


def facts_to_balances(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each fact with non-null clicks to a balance row."""
    spend = amount_or_zero("spend")
    is_out_of_range = F.abs(spend) > _MAX_REGULAR_VALUE
    measures = {
        "rows": lit(1),
        "clicks": col("clicks"),
        "conversions": count_or_zero("conversions"),
        "spend": when(is_out_of_range, 0).otherwise(spend),
    }
    return filter_known_clicks(facts).select(
        *keys,
        when(is_out_of_range, spend).alias("outsized_spend"),
        *(
            value.cast(_MEASURE_TYPES[name]).alias(name)
            for name, value in measures.items()
        ),
    )


def negate_balances(balances: DataFrame) -> DataFrame:
    """Negate every measure, so that merging the result retracts the given balances."""
    return balances.withColumns({name: -col(name) for name in _MEASURE_TYPES})


def merge_balances(keys: Sequence[str], *balances: DataFrame) -> DataFrame:
    """Sum balances by ``keys`` and drop groups with no remaining facts."""
    return (
        union_by_name(balances)
        .groupBy(*keys, "outsized_spend")
        .agg(*(F.sum(name).alias(name) for name in _MEASURE_TYPES))
        .filter(col("rows") > 0)
    )


def balances_to_totals(balances: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate merged balances into ``rows`` and one ``total_<metric>`` column per metric."""
    outsized_spend = zeroifnull(F.sum(col("outsized_spend") * col("rows")))
    return balances.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("clicks").cast("bigint").alias("total_clicks"),
        F.sum("conversions").cast("bigint").alias("total_conversions"),
        (F.sum("spend").cast("double") + outsized_spend).alias("total_spend"),
    )
