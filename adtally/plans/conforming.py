"""Conform raw vendor records to the fact schema and deduplicate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally.feeds import CAMPAIGN_FEED, NETWORK_FEED
from adtally.functions.numbers import parse_amount, parse_count
from adtally.operators.conform import conform
from adtally.operators.dedup import deduplicate
from adtally.plans import sql_terms as sql
from adtally.sources.archive import Archive


def normalize_dates(spark: SparkSession, archive: str) -> DataFrame:
    """Return vendor B's raw date strings with the parsed date and midnight timestamp."""
    networks = Archive(spark, archive).table("network_feed")
    raw_columns = ["ad_network_id", "report_date"]
    return conform(networks, NETWORK_FEED, raw_columns).select(
        *raw_columns, "date_str", "event_timestamp"
    )


NORMALIZE_DATES_SQL = f"""
SELECT ad_network_id, report_date, {sql.DATE_STR}, event_timestamp
FROM (SELECT *, {sql.report_date("report_date")} AS event_timestamp FROM network_feed)
"""


def normalize_timestamps(spark: SparkSession, archive: str) -> DataFrame:
    """Return vendor A's raw timestamps with the parsed UTC timestamp and date."""
    campaigns = Archive(spark, archive).table("campaign_feed")
    campaigns = campaigns.withColumn(
        "data_vendor_timestamp", col("data.vendor_timestamp")
    )
    raw_columns = ["vendor_timestamp", "data_vendor_timestamp"]
    return conform(campaigns, CAMPAIGN_FEED, raw_columns).select(
        *raw_columns, "event_timestamp", "date_str"
    )


_CAMPAIGN_TIME_SQL = f"""
coalesce({sql.parse_vendor_time("vendor_timestamp")}, {sql.parse_vendor_time("data.vendor_timestamp")})
"""

NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT vendor_timestamp, data.vendor_timestamp AS data_vendor_timestamp, event_timestamp,
       {sql.DATE_STR}
FROM (SELECT *, {_CAMPAIGN_TIME_SQL} AS event_timestamp FROM campaign_feed)
"""


def cast_lenient(spark: SparkSession, archive: str) -> DataFrame:
    """Return vendor B's metrics as raw strings and parsed numbers; invalid values become null."""
    networks = Archive(spark, archive).table("network_feed")
    return networks.select(
        "ad_network_id",
        col("impressions").alias("impressions_text"),
        col("clicks").alias("clicks_text"),
        col("spend_usd").alias("spend_text"),
        parse_count("impressions").alias("impressions"),
        parse_count("clicks").alias("clicks"),
        parse_amount("spend_usd").alias("spend"),
    )


CAST_LENIENT_SQL = f"""
SELECT ad_network_id, n.impressions AS impressions_text, n.clicks AS clicks_text,
       spend_usd AS spend_text, {sql.count("n.impressions")} AS impressions,
       {sql.count("n.clicks")} AS clicks, {sql.amount("spend_usd")} AS spend
FROM network_feed n
"""


def conform_nested_feed(spark: SparkSession, archive: str) -> DataFrame:
    """Map vendor A's records to the fact schema, coalescing top-level and nested fields."""
    return conform(Archive(spark, archive).table("campaign_feed"), CAMPAIGN_FEED)


RECEIVED_CAMPAIGNS_SQL = f"""
SELECT *, {sql.DATE_STR}
FROM (
    SELECT coalesce(campaign_id, data.campaign_id) AS id,
           'vendor_a' AS vendor,
           coalesce(campaign_name, data.campaign_name) AS name,
           coalesce(c.platform, data.platform) AS platform,
           coalesce(c.status, data.status) AS status,
           coalesce(audience.region, data.audience.region, c.region, data.region) AS region,
           coalesce(audience.age_group, data.audience.age_group, c.age_group, data.age_group)
               AS age_group,
           coalesce(metrics.impressions, data.metrics.impressions,
                    {sql.count("c.impressions")}, {sql.count("data.impressions")}) AS impressions,
           coalesce(metrics.clicks, data.metrics.clicks,
                    {sql.count("c.clicks")}, {sql.count("data.clicks")}) AS clicks,
           coalesce(metrics.conversions, data.metrics.conversions,
                    {sql.count("c.conversions")}, {sql.count("data.conversions")}) AS conversions,
           coalesce(metrics.spend, data.metrics.spend,
                    {sql.amount("c.spend")}, {sql.amount("data.spend")}) AS spend,
           {_CAMPAIGN_TIME_SQL} AS event_timestamp,
           received_at,
           list_concat(audience.interests, data.audience.interests) AS interests
    FROM campaign_feed c
)
"""

CONFORM_NESTED_FEED_SQL = f"SELECT {sql.RECORD_COLUMNS} FROM ({RECEIVED_CAMPAIGNS_SQL})"


def conform_flat_feed(spark: SparkSession, archive: str) -> DataFrame:
    """Map vendor B's string columns to the fact schema, with nulls for missing fields."""
    return conform(Archive(spark, archive).table("network_feed"), NETWORK_FEED)


RECEIVED_NETWORKS_SQL = f"""
SELECT *, {sql.DATE_STR}
FROM (
    SELECT ad_network_id AS id, 'vendor_b' AS vendor, network_name AS name,
           network_name AS platform, NULL::VARCHAR AS status, region, NULL::VARCHAR AS age_group,
           {sql.count("n.impressions")} AS impressions, {sql.count("n.clicks")} AS clicks,
           NULL::BIGINT AS conversions, {sql.amount("spend_usd")} AS spend,
           {sql.report_date("report_date")} AS event_timestamp, received_at, device_type
    FROM network_feed n
)
"""

CONFORM_FLAT_FEED_SQL = f"SELECT {sql.RECORD_COLUMNS} FROM ({RECEIVED_NETWORKS_SQL})"


def union_feeds(spark: SparkSession, archive: str) -> DataFrame:
    """Union the conformed records from both vendors, keeping duplicates."""
    return Archive(spark, archive).records()


RECEIVED_RECORDS_SQL = f"""
SELECT {sql.RECORD_COLUMNS}, received_at FROM ({RECEIVED_CAMPAIGNS_SQL})
UNION ALL
SELECT {sql.RECORD_COLUMNS}, received_at FROM ({RECEIVED_NETWORKS_SQL})
"""

UNION_FEEDS_SQL = f"SELECT {sql.RECORD_COLUMNS} FROM ({RECEIVED_RECORDS_SQL})"


def dedup_events(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate records by vendor, ID and event time, with deterministic tie-breaking."""
    return deduplicate(Archive(spark, archive).records())


DEDUP_EVENTS_SQL = f"""
SELECT * FROM ({UNION_FEEDS_SQL})
QUALIFY row_number() OVER (PARTITION BY {sql.FACT_KEY} ORDER BY {sql.DEDUP_ORDER}) = 1
"""

LATEST_RECORDS_SQL = f"""
SELECT * FROM ({RECEIVED_RECORDS_SQL})
QUALIFY row_number() OVER (
    PARTITION BY {sql.FACT_KEY} ORDER BY received_at DESC, {sql.DEDUP_ORDER}
) = 1
"""
