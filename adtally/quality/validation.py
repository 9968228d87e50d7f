"""Row-level validation rules for conformed records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, least, trim, when

from adtally.functions.numbers import is_finite
from adtally.schema import METRICS


def get_standard_rules() -> dict[str, Column]:
    """Return failure conditions by rule name. A condition that evaluates to null is a pass."""
    return {
        "missing_id": isnull("id") | (trim("id") == ""),
        "invalid_date": isnull("event_timestamp"),
        "missing_clicks": isnull("clicks"),
        "bad_spend": isnull("spend") | ~is_finite("spend"),
        "negative_metric": least(*METRICS) < 0,
        "clicks_over_impressions": col("clicks") > col("impressions"),
    }


def with_failed_rules(
    records: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add ``failed_rules``: the comma-separated names of failed rules, or an empty string."""
    rules = get_standard_rules() if rules is None else rules
    failures = (when(condition, name) for name, condition in rules.items())
    return records.withColumn("failed_rules", concat_ws(",", *failures))


def split_valid_invalid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and invalid DataFrames based on their ``failed_rules`` column."""
    is_valid = col("failed_rules") == ""
    return records.filter(is_valid).drop("failed_rules"), records.filter(~is_valid)
