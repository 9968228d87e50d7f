"""Models for pricing, conversions, clicks and campaign lifecycle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.models import conversions, forecast, pricing, segments, stops, traffic
from adtally.plans import sql_terms as sql
from adtally.sources.archive import Archive

#: Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START = date(2025, 4, 14)


def trim_click_cost_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Compute cost-per-click outlier bounds for each platform."""
    return pricing.trim_click_cost_outliers(Archive(spark, archive).facts())


def daily_price_index(spark: SparkSession, archive: str) -> DataFrame:
    """Compute a daily cost-per-click index, controlling for campaign mix."""
    return pricing.daily_price_index(Archive(spark, archive).facts())


def _index_iteration_sql(iteration: int) -> str:
    return f"""
    prices_{iteration} AS (
        SELECT vendor, id, sum(spend) / sum(clicks * factor) AS price
        FROM paid JOIN index_{iteration - 1} USING (date_str) GROUP BY vendor, id
    ),
    index_{iteration} AS (
        SELECT date_str, sum(spend) / sum(clicks * price) AS factor
        FROM paid JOIN prices_{iteration} USING (vendor, id) GROUP BY date_str
    )"""


DAILY_PRICE_INDEX_SQL = f"""
WITH paid AS (SELECT * FROM {sql.PAID_CLICKS} WHERE id IS NOT NULL AND date_str <> 'invalid_date'),
index_0 AS (SELECT DISTINCT date_str, 1.0::DOUBLE AS factor FROM paid),
{",".join(_index_iteration_sql(iteration) for iteration in range(1, 11))}
SELECT date_str, count(DISTINCT (vendor, id)) AS campaigns,
       sum(spend) / sum(clicks) AS cost_per_click,
       any_value(factor) / (SELECT avg(factor) FROM index_10) AS price_index
FROM paid JOIN index_10 USING (date_str) GROUP BY date_str
"""


def fit_spend_response(spark: SparkSession, archive: str) -> DataFrame:
    """Fit a log-log regression of clicks on spend for each campaign."""
    return pricing.fit_spend_response(Archive(spark, archive).facts())


FIT_SPEND_RESPONSE_SQL = f"""
SELECT vendor, id, count(*) AS "rows", regr_slope(ln(clicks), ln(spend)) AS elasticity,
       exp(regr_intercept(ln(clicks), ln(spend))) AS clicks_at_one_dollar,
       regr_r2(ln(clicks), ln(spend)) AS r_squared
FROM {sql.PAID_CLICKS} WHERE id IS NOT NULL GROUP BY vendor, id
HAVING count(*) >= 20 AND count(DISTINCT spend) > 1 AND count(DISTINCT clicks) > 1
"""


def estimate_missing_conversions(
    spark: SparkSession, archive: str, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Estimate conversions for vendor A's facts with null conversions or in the holdout set."""
    return conversions.estimate_missing_conversions(
        Archive(spark, archive).facts(), as_of
    )


#: The result of ``estimate_missing_conversions`` without the estimate.
UNTRAINED_FACTS_SQL = """
SELECT id, event_timestamp, clicks, conversions FROM fact_store
WHERE vendor = 'vendor_a' AND clicks >= 0
  AND (conversions IS NULL OR date_str = 'invalid_date' OR date_str >= '2025-04-14')
"""


def forecast_daily_clicks(
    spark: SparkSession, archive: str, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Forecast each active campaign's daily clicks for two weeks, alongside the actuals."""
    return forecast.forecast_daily_clicks(Archive(spark, archive).facts(), as_of)


#: The result of ``forecast_daily_clicks`` without the forecast.
FORECAST_DAYS_SQL = f"""
WITH wanted AS (
    SELECT vendor, id, sum(clicks) / 28 AS baseline_clicks,
           (DATE '2025-04-14' + unnest(range(14))::INT)::VARCHAR AS date_str
    FROM {sql.CAMPAIGN_FACTS} f WHERE f.date_str BETWEEN '2025-03-17' AND '2025-04-13'
    GROUP BY vendor, id
)
SELECT vendor, id, date_str, coalesce(sum(clicks), 0)::BIGINT AS actual_clicks, baseline_clicks
FROM wanted LEFT JOIN fact_store USING (vendor, id, date_str)
GROUP BY vendor, id, date_str, baseline_clicks
"""


def predict_campaign_stop(
    spark: SparkSession, archive: str, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Predict which of vendor A's active campaigns are about to end."""
    return stops.predict_campaign_stop(Archive(spark, archive).facts(), as_of)


#: The result of ``predict_campaign_stop`` without the score.
RUNNING_CAMPAIGNS_SQL = """
SELECT id, NOT bool_or(date_str BETWEEN '2025-04-21' AND '2025-04-27') AS stopped
FROM fact_store WHERE vendor = 'vendor_a' AND id IS NOT NULL
GROUP BY id HAVING bool_or(date_str BETWEEN '2025-04-07' AND '2025-04-13')
"""


def cluster_campaigns(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster campaigns into five segments by volume, click-through rate and cost per click."""
    return segments.cluster_campaigns(Archive(spark, archive).facts())


#: The result of ``cluster_campaigns`` without the segment.
CAMPAIGN_MEASURES_SQL = """
SELECT vendor, id, avg(impressions) AS mean_impressions,
       sum(clicks) / sum(impressions) AS ctr, sum(spend) / sum(clicks) AS cost_per_click
FROM fact_store
WHERE id IS NOT NULL AND impressions > 0 AND clicks > 0 AND spend > 0 AND isfinite(spend)
GROUP BY vendor, id
"""


def flag_suspicious_traffic(spark: SparkSession, archive: str) -> DataFrame:
    """Rank facts that are outliers for their campaign and may indicate invalid traffic."""
    return traffic.flag_suspicious_traffic(Archive(spark, archive).facts())
