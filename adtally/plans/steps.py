"""Individual load and reporting steps, exposed so that each one's output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from adtally.analytics import reports
from adtally.feeds import CAMPAIGN_FEED, NETWORK_FEED
from adtally.functions.times import received_day, received_time
from adtally.jobs.publish import publish_report
from adtally.operators.conform import conform, with_load_time
from adtally.operators.filters import filter_valid_dates, undated, filter_known_clicks
from adtally.plans import sql_terms as sql
from adtally.plans.conforming import (
    CONFORM_FLAT_FEED_SQL,
    CONFORM_NESTED_FEED_SQL,
    RECEIVED_RECORDS_SQL,
    UNION_FEEDS_SQL,
)
from adtally.plans.loads import RELOAD_TIME
from adtally.plans.reports import TOTALS_BY_CAMPAIGN_SQL
from adtally.schema import FACT_KEY, LABELS, LOAD_TIME, METRICS
from adtally.scratch import new_folder
from adtally.sources.archive import Archive
from adtally.sources.report_files import read_report


def _conform_campaigns(spark: SparkSession, archive: str) -> DataFrame:
    return conform(Archive(spark, archive).table("campaign_feed"), CAMPAIGN_FEED)


def _conform_networks(spark: SparkSession, archive: str) -> DataFrame:
    return conform(Archive(spark, archive).table("network_feed"), NETWORK_FEED)


def resolve_aliases(spark: SparkSession, archive: str) -> DataFrame:
    """Resolve each of vendor A's fields from the first source alias with a valid value."""
    return _conform_campaigns(spark, archive).select("id", *LABELS, *METRICS)


RESOLVE_ALIASES_SQL = f"""
SELECT * EXCLUDE (vendor, event_timestamp, date_str) FROM ({CONFORM_NESTED_FEED_SQL})
"""


def resolve_timestamp_aliases(spark: SparkSession, archive: str) -> DataFrame:
    """Parse vendor A's top-level event timestamp, falling back to the one in the envelope."""
    return _conform_campaigns(spark, archive).select("id", "event_timestamp")


RESOLVE_TIMESTAMP_ALIASES_SQL = (
    f"SELECT id, event_timestamp FROM ({CONFORM_NESTED_FEED_SQL})"
)


def tag_vendor(spark: SparkSession, archive: str) -> DataFrame:
    """Return each delivered record tagged with its vendor."""
    return Archive(spark, archive).records().select("vendor", "id", "name")


TAG_VENDOR_SQL = f"SELECT vendor, id, name FROM ({UNION_FEEDS_SQL})"


def pad_missing_columns(spark: SparkSession, archive: str) -> DataFrame:
    """Return the columns missing from vendor B's feed, filled with typed nulls."""
    return _conform_networks(spark, archive).select(
        "id", "region", "status", "age_group", "conversions"
    )


PAD_MISSING_COLUMNS_SQL = f"""
SELECT id, region, status, age_group, conversions FROM ({CONFORM_FLAT_FEED_SQL})
"""


def timestamp_to_date(spark: SparkSession, archive: str) -> DataFrame:
    """Derive the UTC date of each vendor A record with a valid event timestamp."""
    return filter_valid_dates(_conform_campaigns(spark, archive)).select(
        "id", "event_timestamp", "date_str"
    )


TIMESTAMP_TO_DATE_SQL = f"""
SELECT id, event_timestamp, date_str FROM ({CONFORM_NESTED_FEED_SQL})
WHERE event_timestamp IS NOT NULL
"""


def date_to_timestamp(spark: SparkSession, archive: str) -> DataFrame:
    """Derive a midnight event timestamp for each vendor B record with a valid date."""
    return filter_valid_dates(_conform_networks(spark, archive)).select(
        "id", "date_str", "event_timestamp"
    )


DATE_TO_TIMESTAMP_SQL = f"""
SELECT id, date_str, event_timestamp FROM ({CONFORM_FLAT_FEED_SQL})
WHERE event_timestamp IS NOT NULL
"""


def format_event_time(spark: SparkSession, archive: str) -> DataFrame:
    """Return each record's event and arrival times in the canonical storage format."""
    records = Archive(spark, archive).records("received_at")
    return records.select(
        *FACT_KEY,
        received_time().alias("received_time"),
        received_day().alias("received_day"),
    )


FORMAT_EVENT_TIME_SQL = f"""
SELECT {sql.FACT_KEY}, {sql.format_timestamp("received_at")} AS received_time,
       strftime(received_at, '%Y-%m-%d') AS received_day
FROM ({RECEIVED_RECORDS_SQL})
"""


def derive_partition_date(spark: SparkSession, archive: str) -> DataFrame:
    """Return each delivered record's partition value: its event date, or ``invalid_date``."""
    return Archive(spark, archive).records().select(*FACT_KEY, "date_str")


DERIVE_PARTITION_DATE_SQL = f"SELECT {sql.FACT_KEY}, date_str FROM ({UNION_FEEDS_SQL})"


def stamp_load_time(
    spark: SparkSession, archive: str, load_time: str = RELOAD_TIME
) -> DataFrame:
    """Add the same load timestamp to all delivered records."""
    return with_load_time(Archive(spark, archive).records(), load_time).select(
        *FACT_KEY, LOAD_TIME
    )


STAMP_LOAD_TIME_SQL = f"""
SELECT {sql.FACT_KEY}, '{RELOAD_TIME}' AS etl_load_utc_ts FROM ({UNION_FEEDS_SQL})
"""


def sink_partitioned_parquet(spark: SparkSession, archive: str) -> DataFrame:
    """Write the facts partitioned by date and count the rows in each partition."""
    store = Archive(spark, archive).restore_store()
    return store.read().groupBy("date_str").agg(count("*").alias("rows"))


SINK_PARTITIONED_PARQUET_SQL = (
    'SELECT date_str, count(*) AS "rows" FROM fact_store GROUP BY 1'
)


def scan_partitioned_parquet(spark: SparkSession, archive: str) -> DataFrame:
    """Read the whole partitioned store, deriving ``date_str`` from the partition paths."""
    return Archive(spark, archive).restore_store().read()


SCAN_PARTITIONED_PARQUET_SQL = f"SELECT {sql.FACT_COLUMNS} FROM fact_store"


def sink_dynamic_overwrite(spark: SparkSession, archive: str) -> DataFrame:
    """Overwrite the partitions present in vendor B's batch and count rows per date and vendor."""
    store = Archive(spark, archive).restore_store()
    store.replace_partitions(with_load_time(_conform_networks(spark, archive)))
    return store.read().groupBy("date_str", "vendor").agg(count("*").alias("rows"))


SINK_DYNAMIC_OVERWRITE_SQL = f"""
WITH batch AS (SELECT date_str, vendor FROM ({CONFORM_FLAT_FEED_SQL}))
SELECT date_str, vendor, count(*) AS "rows"
FROM (
    SELECT * FROM batch
    UNION ALL SELECT date_str, vendor FROM fact_store ANTI JOIN batch USING (date_str)
)
GROUP BY date_str, vendor
"""


def filter_reported_clicks(spark: SparkSession, archive: str) -> DataFrame:
    """Return the facts with non-null clicks."""
    return filter_known_clicks(Archive(spark, archive).facts())


FILTER_REPORTED_CLICKS_SQL = f"SELECT * FROM {sql.REPORTED_FACTS}"


def zero_fill_metrics(spark: SparkSession, archive: str) -> DataFrame:
    """Return each fact's metrics with null and NaN replaced by 0."""
    return reports.fill_missing_metrics(Archive(spark, archive).facts()).select(
        *FACT_KEY, *METRICS
    )


ZERO_FILL_METRICS_SQL = f"""
SELECT {sql.FACT_KEY}, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
       coalesce(conversions, 0) AS conversions, {sql.SPEND} AS spend
FROM fact_store
"""


def filter_invalid_dates(spark: SparkSession, archive: str) -> DataFrame:
    """Return the campaign of each fact with non-null clicks and an invalid date."""
    facts = filter_known_clicks(Archive(spark, archive).facts())
    return undated(facts).select("vendor", "id", "name")


FILTER_INVALID_DATES_SQL = f"""
SELECT vendor, id, name FROM {sql.REPORTED_FACTS} WHERE date_str = 'invalid_date'
"""


def sink_csv_reports(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the campaign report and read it back from its CSV files."""
    report = reports.CAMPAIGN_REPORT
    folder = new_folder(spark, "reports")
    published = publish_report(Archive(spark, archive).facts(), folder, report)
    return read_report(spark, folder, report.name, published.schema)


SINK_CSV_REPORTS_SQL = TOTALS_BY_CAMPAIGN_SQL
