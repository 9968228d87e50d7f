"""Streaming jobs that replay the archive in batches, resuming from a checkpoint between them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally.feeds import CAMPAIGN_FEED, NETWORK_FEED, Feed
from adtally.functions.times import received_time, string_to_instant
from adtally.operators.conform import conform, union_by_name, drop_unmapped_fields
from adtally.plans import sql_terms as sql
from adtally.plans.conforming import LATEST_RECORDS_SQL, RECEIVED_CAMPAIGNS_SQL
from adtally.plans.quality import CHECKED_RECORDS_SQL
from adtally.plans.reports import TOTALS_BY_VENDOR_SQL
from adtally.schema import LOAD_TIME
from adtally.scratch import new_folder
from adtally.session import run_concurrently
from adtally.sources.archive import Archive
from adtally.sources.store import PartitionedStore
from adtally.streaming import flights, reports, stores
from adtally.streaming.replay import LandingInbox, QueryStarter, TableInbox, replay


def _replay(archive: Archive, start_query: QueryStarter, **feeds: Feed) -> None:
    """Conform each table named in ``feeds`` and replay their union through one streaming query."""

    def create_inbox(table: str) -> TableInbox:
        return TableInbox(
            drop_unmapped_fields(archive.table(table), feeds[table], ["received_at"])
        )

    inboxes = run_concurrently(
        archive.spark, *(partial(create_inbox, table) for table in feeds)
    )
    streams = (
        conform(inbox.stream(), feed, ["received_at"])
        for inbox, feed in zip(inboxes, feeds.values())
    )
    replay(union_by_name(streams), start_query, *inboxes)


def _replay_both_feeds(archive: Archive, start_query: QueryStarter) -> None:
    _replay(
        archive, start_query, campaign_feed=CAMPAIGN_FEED, network_feed=NETWORK_FEED
    )


def stream_landing_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Stream a landing folder into a store, skipping duplicates, and return the stored facts."""
    inbox = LandingInbox(Archive(spark, archive).table("landing_files"))
    store = PartitionedStore(spark, new_folder(spark, "store"))
    replay(inbox.stream(), stores.FileIngestionStream(store).start, inbox)
    return store.read()


def stream_upsert_facts(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the latest record for each key into a store and return its contents."""
    stream = stores.UpsertStream(spark, new_folder(spark, "store"))
    _replay_both_feeds(Archive(spark, archive), stream.start)
    return stream.store.read().withColumn("received_at", received_time())


STREAM_UPSERT_FACTS_SQL = f"""
SELECT * REPLACE ({sql.format_timestamp("received_at")} AS received_at) FROM ({LATEST_RECORDS_SQL})
"""


def stream_quarantine_health(spark: SparkSession, archive: str) -> DataFrame:
    """Validate records as they arrive and flag days on which a vendor's rejection rate is high."""
    folder = new_folder(spark, "validation")
    stream = stores.ValidatingStream(spark, f"{folder}/store", f"{folder}/quarantine")
    _replay_both_feeds(Archive(spark, archive), stream.start)
    return stream.health()


STREAM_QUARANTINE_HEALTH_SQL = f"""
SELECT vendor, strftime(received_at, '%Y-%m-%d') AS received_day,
       count(*) FILTER (failed_rules = '') AS accepted,
       count(*) FILTER (failed_rules <> '') AS rejected,
       count(*) - count(event_timestamp) AS undated, 4 * rejected > count(*) AS alert
FROM ({CHECKED_RECORDS_SQL}) GROUP BY vendor, received_day
"""


def stream_totals_by_vendor(spark: SparkSession, archive: str) -> DataFrame:
    """Update the vendor report as facts are appended and return its latest version."""
    facts = (
        Archive(spark, archive)
        .facts()
        .select("vendor", "id", "clicks", "spend", LOAD_TIME)
    )
    inbox = TableInbox(facts, arrival=string_to_instant(LOAD_TIME))
    report = reports.VendorTotals(spark, new_folder(spark, "vendor-totals"))
    replay(inbox.stream(), report.start, inbox)
    return report.read()


STREAM_TOTALS_BY_VENDOR_SQL = TOTALS_BY_VENDOR_SQL


def stream_hourly_platform_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate vendor A's spend and clicks by platform and hour, tracking late data separately."""
    report = reports.HourlyPlatformTotals(spark, new_folder(spark, "hourly-totals"))
    feed = CAMPAIGN_FEED.only("platform", "clicks", "spend", "event_timestamp")
    _replay(Archive(spark, archive), report.start, campaign_feed=feed)
    return report.read()


STREAM_HOURLY_PLATFORM_TOTALS_SQL = f"""
SELECT platform, left(event_timestamp, 13) || ':00:00' AS hour_start,
       count(*) FILTER (NOT late) AS records, sum(if(late, 0, clicks))::BIGINT AS total_clicks,
       sum(if(late, 0, {sql.SPEND})) AS total_spend, count(*) FILTER (late) AS late_records,
       sum(if(late, {sql.SPEND}, 0)) AS late_spend
FROM (
    SELECT *, received_at > event_timestamp::TIMESTAMP + INTERVAL 48 HOURS AS late
    FROM ({RECEIVED_CAMPAIGNS_SQL}) WHERE event_timestamp IS NOT NULL AND clicks IS NOT NULL
)
GROUP BY platform, hour_start
"""


def stream_campaign_flights(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize vendor A's events into campaign flights (periods of continuous reporting)."""
    report = flights.CampaignFlights(spark, new_folder(spark, "flights"))
    feed = CAMPAIGN_FEED.only("id", "event_timestamp")
    _replay(Archive(spark, archive), report.start, campaign_feed=feed)
    return report.read()


STREAM_CAMPAIGN_FLIGHTS_SQL = f"""
WITH moments AS (
    SELECT id, event_timestamp::TIMESTAMP AS moment, count(*) AS n FROM ({RECEIVED_CAMPAIGNS_SQL})
    WHERE id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY id, moment
),
paused AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY id ORDER BY moment) + INTERVAL 24 HOURS
              AS after_pause
    FROM moments
)
SELECT id, {sql.format_timestamp("min(moment)")} AS flight_start,
       {sql.format_timestamp("max(moment)")} AS flight_end, sum(n)::BIGINT AS records
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY moment) AS flight
    FROM paused
)
GROUP BY id, flight
"""


def stream_restated_daily_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain daily totals, restating them when records are resent or corrected."""
    folder = new_folder(spark, "daily-totals")
    report = reports.RestatedDailyTotals(spark, f"{folder}/records", f"{folder}/totals")
    _replay_both_feeds(Archive(spark, archive), report.start)
    return report.read()


STREAM_RESTATED_DAILY_TOTALS_SQL = f"""
SELECT vendor, date_str, count(*) AS facts, {sql.TOTAL_CLICKS}, {sql.TOTAL_CONVERSIONS},
       {sql.TOTAL_SPEND}
FROM ({LATEST_RECORDS_SQL}) WHERE clicks IS NOT NULL GROUP BY vendor, date_str
"""
