"""Campaign rankings by spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, desc, rint, row_number

from adtally.functions.numbers import is_finite, to_cents, sum_metrics
from adtally.functions.times import extract_month_str
from adtally.operators.filters import (
    filter_campaign_facts,
    filter_known_campaigns,
    filter_known_clicks,
)
from adtally.operators.ordering import with_cumulative_share
from adtally.schema import CAMPAIGN_KEY


def top_campaigns_by_month(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` spenders per vendor and month; ties go to more clicks, then lower id."""
    rank_window = Window.partitionBy("vendor", "month").orderBy(
        desc("total_spend"), desc("total_clicks"), "id"
    )
    # Spark applies the limit in each task before the window shuffle.
    return (
        filter_campaign_facts(facts)
        .groupBy("vendor", extract_month_str("date_str").alias("month"), "id")
        .agg(*sum_metrics("spend", "clicks"))
        .withColumn("total_spend", to_cents("total_spend"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .withColumn("position", col("position").cast("bigint"))
        .select("vendor", "month", "position", "id", "total_spend", "total_clicks")
    )


def spend_concentration(facts: DataFrame) -> DataFrame:
    """Rank campaigns with positive, finite spend and add their cumulative share of spend."""
    campaign_spend = (
        filter_known_campaigns(filter_known_clicks(facts))
        .groupBy(*CAMPAIGN_KEY)
        .agg(*sum_metrics("spend"))
        .withColumn("total_spend", to_cents("total_spend"))
        .filter(is_finite("total_spend") & (col("total_spend") > 0))
    )
    sort_order = [desc("total_spend"), asc("vendor"), asc("id")]
    return with_cumulative_share(
        campaign_spend, sort_order, weight=rint(col("total_spend") * 100)
    )
