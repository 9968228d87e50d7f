"""Data quality metrics, column profiling and audit sampling for stored facts."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    struct,
    when,
)

from adtally.functions.numbers import count_or_zero, nan_to_null
from adtally.functions.text import normalize_label
from adtally.operators.sampling import stratified_sample
from adtally.schema import LABELS, METRICS, RECORD_COLUMNS


def data_health_by_day(facts: DataFrame) -> DataFrame:
    """Count missing values, negative metrics and duplicate keys per vendor and date."""
    checks = {
        "missing_id": isnull("id"),
        "missing_region": isnull("region"),
        "missing_clicks": isnull("clicks"),
        "missing_spend": isnull(nan_to_null("spend")),
        "negative_rows": least(*METRICS, lit(0)) < 0,
    }
    conditions = {**checks, "healthy": ~reduce(operator.or_, checks.values())}
    counts_per_key = facts.groupBy("vendor", "date_str", "id", "event_timestamp").agg(
        count("*").alias("copies"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return counts_per_key.groupBy("vendor", "date_str").agg(
        F.sum("copies").alias("rows"),
        *(F.sum(check_name).alias(check_name) for check_name in checks),
        (F.sum("copies") - count("*")).alias("surplus_rows"),
        (F.sum("healthy") / F.sum("copies")).alias("healthy_share"),
    )


def profile_text_columns(facts: DataFrame) -> DataFrame:
    """Profile the id and each label per vendor: null count, cardinality, max length and mode.

    If ``folded_values`` is less than ``distinct_values``, some values differ only in case or
    surrounding spaces and are candidates for repair rules.
    """
    group_cols = ["vendor", "column_name"]
    has_value = isnotnull("value")
    value_counts = (
        facts.unpivot("vendor", ["id", *LABELS], "column_name", "value")
        .groupBy(*group_cols, "value")
        .count()
    )
    sort_key = struct((-col("count")).alias("minus_count"), "value")
    normalized_stats = value_counts.groupBy(
        normalize_label("value").alias("folded"), *group_cols
    ).agg(
        F.sum("count").alias("cells"),
        count("value").alias("spellings"),
        F.max(length("value")).alias("longest"),
        F.min(when(has_value, sort_key)).alias("top"),
    )
    return normalized_stats.groupBy(*group_cols).agg(
        F.sum("cells").alias("rows"),
        count_or_zero(F.sum(when(isnull("folded"), col("cells")))).alias("nulls"),
        F.sum("spellings").alias("distinct_values"),
        count("folded").alias("folded_values"),
        F.max("longest").cast("bigint").alias("max_length"),
        F.min("top")["value"].alias("top_value"),
        count_or_zero(-F.min("top")["minus_count"]).alias("top_rows"),
    )


def draw_audit_sample(facts: DataFrame, size: int = 20, seed: int = 7) -> DataFrame:
    """Draw a reproducible sample per vendor and date, to audit against vendor statements."""
    return stratified_sample(
        facts.select(*RECORD_COLUMNS), ["vendor", "date_str"], size, seed
    )
