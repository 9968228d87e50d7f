"""Breakdowns, trends, rankings and attribution."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import attribution, breakdowns, rankings, trends
from adtally.plans import sql_terms as sql
from adtally.plans.conforming import (
    DEDUP_EVENTS_SQL,
    RECEIVED_CAMPAIGNS_SQL,
    RECEIVED_NETWORKS_SQL,
)
from adtally.sources.archive import Archive


def daily_vendor_kpis(spark: SparkSession, archive: str) -> DataFrame:
    """Report daily totals per vendor, with click-through rate and unit costs."""
    return breakdowns.daily_vendor_kpis(Archive(spark, archive).facts())


DAILY_VENDOR_KPIS_SQL = f"""
SELECT date_str, vendor, count(DISTINCT id) AS campaigns, {sql.TOTAL_IMPRESSIONS},
       {sql.TOTAL_CLICKS}, {sql.TOTAL_CONVERSIONS}, {sql.TOTAL_SPEND},
       total_clicks / nullif(total_impressions, 0) AS ctr,
       total_spend / nullif(total_clicks, 0) AS cost_per_click,
       1000 * total_spend / nullif(total_impressions, 0) AS cost_per_thousand,
       total_spend / nullif(total_conversions, 0) AS cost_per_conversion
FROM {sql.REPORTED_FACTS} GROUP BY date_str, vendor
"""


def totals_by_status(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate spend, clicks and conversions by vendor and campaign status."""
    return breakdowns.totals_by_status(Archive(spark, archive).facts())


TOTALS_BY_STATUS_SQL = f"""
SELECT *, total_spend / nullif(sum(total_spend) OVER (PARTITION BY vendor), 0) AS spend_share
FROM (
    SELECT vendor, status, count(DISTINCT id) AS campaigns, {sql.TOTAL_SPEND}, {sql.TOTAL_CLICKS},
           {sql.TOTAL_CONVERSIONS}
    FROM {sql.REPORTED_FACTS} GROUP BY vendor, status
)
"""


def totals_by_audience(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate metrics by region and age group, with subtotals and a grand total."""
    return breakdowns.totals_by_audience(Archive(spark, archive).facts())


TOTALS_BY_AUDIENCE_SQL = f"""
SELECT ['region_age', 'region', 'age', 'all'][grouping(region, age_group) + 1] AS level,
       region, age_group, count(DISTINCT (vendor, id)) FILTER (id IS NOT NULL) AS campaigns,
       {sql.TOTAL_SPEND}, {sql.TOTAL_CLICKS}, {sql.TOTAL_CONVERSIONS}
FROM {sql.REPORTED_FACTS} GROUP BY CUBE (region, age_group) HAVING count(*) > 0
"""


def top_campaigns_by_month(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten campaigns by spend for each vendor and month."""
    return rankings.top_campaigns_by_month(Archive(spark, archive).facts())


TOP_CAMPAIGNS_BY_MONTH_SQL = f"""
SELECT vendor, month, row_number() OVER (
           PARTITION BY vendor, month ORDER BY total_spend DESC, total_clicks DESC, id
       ) AS position, id, total_spend, total_clicks
FROM (
    SELECT vendor, left(date_str, 7) AS month, id, {sql.TOTAL_CLICKS},
           {sql.cents(f"sum({sql.SPEND})")} AS total_spend
    FROM {sql.CAMPAIGN_FACTS} GROUP BY vendor, month, id
)
QUALIFY position <= 10
"""


def spend_concentration(spark: SparkSession, archive: str) -> DataFrame:
    """Rank all campaigns by spend, with their cumulative share."""
    return rankings.spend_concentration(Archive(spark, archive).facts())


SPEND_CONCENTRATION_SQL = f"""
SELECT *, row_number() OVER ranked AS position,
       sum(total_spend) OVER ranked / sum(total_spend) OVER () AS cumulative_share
FROM (
    SELECT vendor, id, {sql.cents(f"sum({sql.SPEND})")} AS total_spend
    FROM {sql.REPORTED_FACTS} WHERE id IS NOT NULL GROUP BY vendor, id
)
WHERE isfinite(total_spend) AND total_spend > 0
WINDOW ranked AS (ORDER BY total_spend DESC, vendor, id)
"""


def rolling_campaign_spend(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each campaign's daily spend with rolling seven-day and cumulative totals."""
    return trends.rolling_campaign_spend(Archive(spark, archive).facts())


ROLLING_CAMPAIGN_SPEND_SQL = f"""
SELECT *, sum(day_spend) OVER last_week AS spend_7d,
       (sum(day_clicks) OVER last_week)::BIGINT AS clicks_7d,
       sum(day_spend) OVER (PARTITION BY vendor, id ORDER BY date_str) AS spend_to_date
FROM (
    SELECT vendor, id, date_str, sum({sql.SPEND}) AS day_spend, sum(clicks)::BIGINT AS day_clicks
    FROM {sql.CAMPAIGN_FACTS} GROUP BY vendor, id, date_str
)
WINDOW last_week AS (
    PARTITION BY vendor, id ORDER BY date_str::DATE
    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
)
"""


def weekly_platform_change(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each platform's spend and clicks week over week."""
    return trends.weekly_platform_change(Archive(spark, archive).facts())


WEEKLY_PLATFORM_CHANGE_SQL = f"""
WITH weeks AS (
    SELECT vendor, platform, {sql.WEEK} AS monday, {sql.TOTAL_SPEND}, {sql.TOTAL_CLICKS}
    FROM {sql.REPORTED_FACTS} WHERE date_str <> 'invalid_date' GROUP BY vendor, platform, monday
)
SELECT w.vendor, w.platform, w.monday::VARCHAR AS week_start, w.total_spend, w.total_clicks,
       p.total_spend AS previous_spend, p.total_clicks AS previous_clicks,
       CASE WHEN p.total_spend > 0.005 THEN w.total_spend / p.total_spend END AS spend_ratio
FROM weeks w
LEFT JOIN weeks p ON {sql.same("w", "p", "vendor, platform")} AND p.monday = w.monday - 7
"""


def campaign_cohorts(spark: SparkSession, archive: str) -> DataFrame:
    """Compute weekly campaign retention, with cohorts defined by the first reporting week."""
    return trends.campaign_cohorts(Archive(spark, archive).facts())


CAMPAIGN_COHORTS_SQL = f"""
WITH placed AS (
    SELECT *, {sql.WEEK} AS monday, min({sql.WEEK}) OVER (PARTITION BY vendor, id) AS cohort
    FROM {sql.CAMPAIGN_FACTS}
),
sizes AS (SELECT vendor, cohort, count(DISTINCT id) AS size FROM placed GROUP BY vendor, cohort)
SELECT vendor, cohort::VARCHAR AS cohort_week, (monday - cohort) // 7 AS weeks_since,
       count(DISTINCT id) AS campaigns, {sql.TOTAL_SPEND}, campaigns / size AS active_share
FROM placed JOIN sizes USING (vendor, cohort) GROUP BY vendor, cohort, monday, size
"""


def daily_spend_spikes(spark: SparkSession, archive: str) -> DataFrame:
    """Detect days on which a campaign's spend is far above its median."""
    return trends.detect_daily_spend_spikes(Archive(spark, archive).facts())


DAILY_SPEND_SPIKES_SQL = f"""
WITH days AS (
    SELECT vendor, id, date_str,
           round(sum(if(isfinite(spend), spend, 0))::DECIMAL(30, 6), 2)::DECIMAL(30, 4) AS spent
    FROM {sql.CAMPAIGN_FACTS} GROUP BY vendor, id, date_str
),
centred AS (
    SELECT *, median(spent) OVER (PARTITION BY vendor, id) AS middle FROM days
    QUALIFY count(*) OVER (PARTITION BY vendor, id) >= 14
)
SELECT vendor, id, date_str, spent::DOUBLE AS day_spend, middle::DOUBLE AS median_spend,
       gap::DOUBLE AS typical_gap
FROM (SELECT *, median(abs(spent - middle)) OVER (PARTITION BY vendor, id) AS gap FROM centred)
WHERE gap > 0 AND spent - middle > 6 * gap
"""


def sum_network_breakdowns(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up vendor B's latest region and device rows into daily totals per network."""
    return attribution.sum_network_breakdowns(
        Archive(spark, archive).table("network_feed")
    )


_LATEST_BREAKDOWNS_SQL = f"""
SELECT * FROM ({RECEIVED_NETWORKS_SQL}) WHERE event_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, date_str, region, device_type
    ORDER BY received_at DESC, clicks DESC NULLS LAST, impressions DESC NULLS LAST,
             spend DESC NULLS LAST
) = 1
"""

SUM_NETWORK_BREAKDOWNS_SQL = f"""
SELECT id, date_str, count(*) AS breakdowns, {sql.TOTAL_IMPRESSIONS}, {sql.TOTAL_CLICKS},
       {sql.TOTAL_SPEND}
FROM ({_LATEST_BREAKDOWNS_SQL}) GROUP BY id, date_str
"""


def spend_by_device(spark: SparkSession, archive: str) -> DataFrame:
    """Allocate vendor B's spend and clicks to individual device types per region."""
    return attribution.allocate_spend_by_device(
        Archive(spark, archive).table("network_feed")
    )


SPEND_BY_DEVICE_SQL = f"""
WITH listed AS (
    SELECT *, list_distinct(
        [nullif({sql.folded("entry")}, '') FOR entry IN string_split(device_type, ',')]
    ) AS devices
    FROM ({_LATEST_BREAKDOWNS_SQL}) WHERE clicks IS NOT NULL
)
SELECT region, device, count(*) AS "rows",
       sum({sql.SPEND} / greatest(len(devices), 1)) AS attributed_spend,
       sum(clicks / greatest(len(devices), 1)) AS attributed_clicks
FROM listed LEFT JOIN unnest(devices) d(device) ON true GROUP BY region, device
"""


def spend_by_interest(spark: SparkSession, archive: str) -> DataFrame:
    """Allocate vendor A's spend and clicks to audience interests without double counting."""
    return attribution.allocate_spend_by_interest(
        Archive(spark, archive).table("campaign_feed")
    )


SPEND_BY_INTEREST_SQL = f"""
WITH known AS (
    SELECT {sql.FACT_KEY}, list_distinct(flatten(list(interests))) AS interests
    FROM ({RECEIVED_CAMPAIGNS_SQL}) GROUP BY {sql.FACT_KEY}
)
SELECT interest, count(*) AS facts, count(DISTINCT f.id) AS campaigns,
       sum({sql.SPEND} / greatest(len(interests), 1)) AS attributed_spend,
       sum(clicks / greatest(len(interests), 1)) AS attributed_clicks
FROM ({DEDUP_EVENTS_SQL}) f JOIN known k ON {sql.same("f", "k", sql.FACT_KEY)}
LEFT JOIN unnest(interests) i(interest) ON true
WHERE clicks IS NOT NULL GROUP BY interest
"""
