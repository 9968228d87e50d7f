"""The standard reports."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import reports
from adtally.jobs.publish import publish_report, publish_reports, union_reports
from adtally.plans import sql_terms as sql
from adtally.scratch import new_folder
from adtally.sources.archive import Archive
from adtally.sources.report_files import write_report


def _publish(spark: SparkSession, archive: str, report: reports.Report) -> DataFrame:
    return publish_report(
        Archive(spark, archive).facts(), new_folder(spark, "reports"), report
    )


def clean_report_facts(spark: SparkSession, archive: str) -> DataFrame:
    """Return the report input: facts with non-null clicks, with missing metrics filled with 0."""
    return reports.clean_facts(Archive(spark, archive).facts())


CLEAN_REPORT_FACTS_SQL = f"""
SELECT * EXCLUDE (etl_load_utc_ts) REPLACE (
    coalesce(impressions, 0) AS impressions, coalesce(conversions, 0) AS conversions,
    {sql.SPEND} AS spend
)
FROM {sql.REPORTED_FACTS}
"""


def totals_by_vendor(spark: SparkSession, archive: str) -> DataFrame:
    """Publish spend, clicks and the number of campaigns per vendor."""
    return _publish(spark, archive, reports.VENDOR_REPORT)


TOTALS_BY_VENDOR_SQL = f"""
SELECT vendor, {sql.TOTAL_SPEND}, {sql.TOTAL_CLICKS}, count(DISTINCT id) AS campaigns
FROM {sql.REPORTED_FACTS} GROUP BY vendor
"""


def totals_by_campaign(spark: SparkSession, archive: str) -> DataFrame:
    """Publish spend, clicks and row counts per campaign id and name."""
    return _publish(spark, archive, reports.CAMPAIGN_REPORT)


TOTALS_BY_CAMPAIGN_SQL = f"""
SELECT id, name, {sql.TOTAL_SPEND}, {sql.TOTAL_CLICKS}, count(*) AS "rows"
FROM {sql.REPORTED_FACTS} GROUP BY id, name
"""


def totals_by_day_vendor(spark: SparkSession, archive: str) -> DataFrame:
    """Publish spend, clicks and conversions per event time, vendor and name."""
    return _publish(spark, archive, reports.DAY_VENDOR_REPORT)


TOTALS_BY_DAY_VENDOR_SQL = f"""
SELECT event_timestamp, vendor, name, {sql.TOTAL_SPEND}, {sql.TOTAL_CLICKS},
       {sql.TOTAL_CONVERSIONS}
FROM {sql.REPORTED_FACTS} GROUP BY event_timestamp, vendor, name
"""


def count_of_invalid_dates(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the number of facts with invalid dates per campaign."""
    return _publish(spark, archive, reports.INVALID_DATE_REPORT)


COUNT_OF_INVALID_DATES_SQL = f"""
SELECT vendor, id, name, count(*) AS "rows"
FROM {sql.REPORTED_FACTS} WHERE date_str = 'invalid_date' GROUP BY vendor, id, name
"""


def build_reports(spark: SparkSession, archive: str) -> DataFrame:
    """Publish all four reports from the partitioned store and return their union."""
    store = Archive(spark, archive).restore_store()
    return union_reports(
        spark, publish_reports(store.read(), new_folder(spark, "reports"))
    )


BUILD_REPORTS_SQL = f"""
SELECT report, vendor, id, name, event_timestamp, total_spend, total_clicks, total_conversions,
       campaigns, "rows"
FROM (
    SELECT 'totals_by_vendor' AS report, * FROM ({TOTALS_BY_VENDOR_SQL})
    UNION ALL BY NAME SELECT 'totals_by_campaign' AS report, * FROM ({TOTALS_BY_CAMPAIGN_SQL})
    UNION ALL BY NAME SELECT 'totals_by_day_vendor' AS report, * FROM ({TOTALS_BY_DAY_VENDOR_SQL})
    UNION ALL BY NAME
    SELECT 'count_of_invalid_dates' AS report, * FROM ({COUNT_OF_INVALID_DATES_SQL})
)
"""


def sort_report(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the globally sorted campaign report with row numbers for pagination."""
    report = reports.numbered_campaign_report(Archive(spark, archive).facts())
    write_report(report, new_folder(spark, "reports"), "numbered_campaigns")
    return report


SORT_REPORT_SQL = f"""
SELECT *, row_number() OVER (
    ORDER BY id NULLS LAST, {sql.cents("total_spend")} DESC, name NULLS LAST
) AS position
FROM ({TOTALS_BY_CAMPAIGN_SQL})
"""
