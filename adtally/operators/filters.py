"""Common fact filters for reports and models. All are pushed down to the Parquet scan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from adtally.schema import INVALID_DATE


def filter_known_clicks(facts: DataFrame) -> DataFrame:
    """Keep facts with non-null clicks, including 0. Reports count only these facts."""
    return facts.filter(isnotnull("clicks"))


def filter_valid_dates(facts: DataFrame) -> DataFrame:
    """Keep facts with a parseable event time."""
    return facts.filter(col("date_str") != INVALID_DATE)


def undated(facts: DataFrame) -> DataFrame:
    """Keep facts without a parseable event time. They are stored in a single partition."""
    return facts.filter(col("date_str") == INVALID_DATE)


def filter_known_campaigns(facts: DataFrame) -> DataFrame:
    """Keep facts with a non-null campaign id."""
    return facts.filter(isnotnull("id"))


def filter_campaign_facts(facts: DataFrame) -> DataFrame:
    """Keep facts with a campaign id, a valid date and non-null clicks."""
    return filter_known_campaigns(filter_valid_dates(filter_known_clicks(facts)))


def filter_paid_clicks(facts: DataFrame) -> DataFrame:
    """Keep facts with a valid cost per click: positive clicks and finite, positive spend."""
    spend = col("spend")
    return facts.filter((col("clicks") > 0) & (spend > 0) & (spend < float("inf")))
