"""Loading, reloading and maintaining the store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from adtally.analytics.layouts import LAYOUTS, compare_layouts
from adtally.feeds import NETWORK_FEED, PAGED_FEED
from adtally.functions.numbers import sum_metrics
from adtally.jobs.backlog import BATCHED_FACT_SCHEMA, Backlog
from adtally.jobs.compact import compact, compaction_summary
from adtally.jobs.lineage import LINEAGE_SCHEMA, load_with_lineage
from adtally.jobs.load import (
    load_and_report,
    load_landing_folder,
    load_records,
    load_with_backup,
)
from adtally.jobs.merge import import_facts, preview_reload, upsert
from adtally.jobs.publish import union_reports
from adtally.jobs.refresh import IncrementalCampaignReport
from adtally.jobs.retention import ColdStorage
from adtally.operators.conform import conform
from adtally.plans import sql_terms as sql
from adtally.plans.conforming import (
    DEDUP_EVENTS_SQL,
    LATEST_RECORDS_SQL,
    RECEIVED_RECORDS_SQL,
)
from adtally.schema import LOAD_TIME
from adtally.scratch import new_folder
from adtally.session import run_concurrently
from adtally.sources.archive import Archive
from adtally.sources.store import PartitionedStore, collect_distinct_days

#: Fixed load timestamp that makes archive reloads reproducible.
RELOAD_TIME = "2025-07-01 00:00:00"


def ingest_landing_folder(spark: SparkSession, archive: str) -> DataFrame:
    """Load the landing folder's JSON and CSV files into a new store and read it back."""
    store = PartitionedStore(spark, new_folder(spark, "store"))
    load_landing_folder(Archive(spark, archive).restore_landing_folder(), store)
    return store.read()


def ingest_feeds(
    spark: SparkSession, archive: str, load_time: str = RELOAD_TIME
) -> DataFrame:
    """Load both vendor feeds into a new store and read it back."""
    store = PartitionedStore(spark, new_folder(spark, "store"))
    load_records(Archive(spark, archive).records(), store, load_time)
    return store.read()


INGEST_FEEDS_SQL = f"""
SELECT {sql.FACT_COLUMNS}
FROM (SELECT *, '{RELOAD_TIME}' AS etl_load_utc_ts FROM ({DEDUP_EVENTS_SQL}))
"""


def ingest_paged_feed(spark: SparkSession, archive: str) -> DataFrame:
    """Load vendor A's paginated feed into a new store and read it back."""
    store = PartitionedStore(spark, new_folder(spark, "store"))
    load_records(
        conform(Archive(spark, archive).table("paged_feed"), PAGED_FEED), store
    )
    return store.read()


#: The result of ``ingest_paged_feed`` without the load timestamp, which varies by run.
PAGED_FACTS_SQL = f"""
SELECT *, {sql.DATE_STR}
FROM (
    SELECT r.campaign_id AS id, 'vendor_a' AS vendor, r.campaign_name AS name,
           r.platform AS platform, r.status AS status, r.audience.region AS region,
           r.audience.age_group AS age_group, r.metrics.impressions AS impressions,
           r.metrics.clicks AS clicks, r.metrics.conversions AS conversions,
           r.metrics.spend AS spend, {sql.parse_vendor_time("r.vendor_timestamp")} AS event_timestamp
    FROM paged_feed LEFT JOIN unnest(data) records(r) ON true
)
QUALIFY row_number() OVER (PARTITION BY {sql.FACT_KEY} ORDER BY {sql.DEDUP_ORDER}) = 1
"""


def run_load_and_reports(spark: SparkSession, archive: str) -> DataFrame:
    """Load the landing files into the existing store, then publish and return all reports."""
    tables = Archive(spark, archive)
    landing, store = run_concurrently(
        spark, tables.restore_landing_folder, tables.restore_store
    )
    reports = load_and_report(spark, landing, store.path, new_folder(spark, "reports"))
    return union_reports(spark, reports)


def reload_store_partitions(
    spark: SparkSession, archive: str, load_time: str = RELOAD_TIME
) -> DataFrame:
    """Overwrite the date partitions present in the incoming batch and return the full store."""
    tables = Archive(spark, archive)
    store = tables.restore_store()
    load_records(tables.records(), store, load_time)
    return store.read()


RELOAD_STORE_PARTITIONS_SQL = f"""
WITH batch AS ({INGEST_FEEDS_SQL})
SELECT * FROM batch
UNION ALL
SELECT {sql.FACT_COLUMNS} FROM fact_store WHERE date_str NOT IN (SELECT date_str FROM batch)
"""


def reload_one_vendor(spark: SparkSession, archive: str) -> DataFrame:
    """Reload vendor B into a store partitioned by vendor and date, and return control totals."""
    tables = Archive(spark, archive)
    store = tables.restore_store(partition_by=("vendor", "date_str"))
    records = conform(tables.table("network_feed"), NETWORK_FEED)
    load_records(records, store)
    is_reloaded = (col("vendor") == NETWORK_FEED.vendor) & col("date_str").isin(
        collect_distinct_days(records)
    )
    return (
        store.read()
        .groupBy(*store.partition_by)
        .agg(count("*").alias("rows"), *sum_metrics("clicks", "spend"))
        .withColumn("reloaded", is_reloaded)
    )


RELOAD_ONE_VENDOR_SQL = f"""
WITH batch AS (SELECT * FROM ({DEDUP_EVENTS_SQL}) WHERE vendor = 'vendor_b')
SELECT vendor, date_str, count(*) AS "rows", {sql.TOTAL_CLICKS}, {sql.TOTAL_SPEND}, reloaded
FROM (
    SELECT *, true AS reloaded FROM batch
    UNION ALL BY NAME
    SELECT *, false AS reloaded FROM fact_store ANTI JOIN batch USING (vendor, date_str)
)
GROUP BY vendor, date_str, reloaded
"""


def resume_stopped_loads(spark: SparkSession, archive: str) -> DataFrame:
    """Load records in monthly batches, interrupting and resuming after the first write."""
    records = Archive(spark, archive).records("received_at")
    base_dir = new_folder(spark, "backlog")
    store = PartitionedStore(spark, f"{base_dir}/store", BATCHED_FACT_SCHEMA)
    next(Backlog(records, store, f"{base_dir}/ledger").steps(), None)
    Backlog(records, store, f"{base_dir}/ledger").run()
    return store.read().drop(LOAD_TIME)


RESUME_STOPPED_LOADS_SQL = f"""
SELECT {sql.RECORD_COLUMNS}, strftime(received_at, '%Y-%m') AS batch_month
FROM ({RECEIVED_RECORDS_SQL})
QUALIFY batch_month = max(batch_month) OVER (PARTITION BY date_str) AND row_number() OVER (
    PARTITION BY batch_month, {sql.FACT_KEY} ORDER BY {sql.DEDUP_ORDER}
) = 1
"""


def upsert_facts(
    spark: SparkSession, archive: str, load_time: str = RELOAD_TIME
) -> DataFrame:
    """Upsert the incoming batch into the existing facts by key and return the full store."""
    tables = Archive(spark, archive)
    store = PartitionedStore(spark, new_folder(spark, "store"))
    import_facts(tables.facts(), store)
    upsert(tables.records("received_at"), store, load_time)
    return store.read()


UPSERT_FACTS_SQL = f"""
WITH batch AS (SELECT *, '{RELOAD_TIME}' AS etl_load_utc_ts FROM ({LATEST_RECORDS_SQL}))
SELECT {sql.FACT_COLUMNS} FROM batch
UNION ALL
SELECT {sql.FACT_COLUMNS} FROM fact_store f ANTI JOIN batch b ON {sql.same("f", "b", sql.FACT_KEY)}
"""


def preview_reload_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Count the facts that a reload would insert, update, leave unchanged or delete."""
    tables = Archive(spark, archive)
    return preview_reload(tables.records(), tables.facts())


PREVIEW_RELOAD_CHANGES_SQL = f"""
WITH batch AS ({DEDUP_EVENTS_SQL}),
at_stake AS (SELECT *, {sql.SPEND} AS known_spend FROM fact_store SEMI JOIN batch USING (date_str)),
compared AS (
    SELECT coalesce(b.date_str, s.date_str) AS day, coalesce(b.vendor, s.vendor) AS seller,
           CASE WHEN count(s.vendor) = 0 THEN 'added'
                WHEN count(b.vendor) = 0 THEN 'lost'
                WHEN bool_and({sql.same("b", "s", sql.CONTENT_COLUMNS)}) THEN 'unchanged'
                ELSE 'changed' END AS fate,
           sum(known_spend) AS spend
    FROM batch b FULL JOIN at_stake s ON {sql.same("b", "s", sql.FACT_KEY + ", date_str")}
    GROUP BY day, seller, coalesce(b.id, s.id), coalesce(b.event_timestamp, s.event_timestamp)
)
SELECT day AS date_str, seller AS vendor,
       count(*) FILTER (fate = 'added') AS added, count(*) FILTER (fate = 'changed') AS changed,
       count(*) FILTER (fate = 'unchanged') AS unchanged, count(*) FILTER (fate = 'lost') AS lost,
       coalesce(sum(spend) FILTER (fate = 'lost'), 0) AS lost_spend
FROM compared GROUP BY day, seller
"""


def compact_store(spark: SparkSession, archive: str) -> DataFrame:
    """Compact a store with multiple files per date partition and return control totals."""
    store = Archive(spark, archive).restore_appended_store()
    return compaction_summary(store, compact(store))


#: The result of ``compact_store`` without ``files_before``, which depends on the writers.
COMPACTED_DAYS_SQL = f"""
SELECT date_str, count(*) AS "rows",
       count(DISTINCT (vendor, id)) FILTER (id IS NOT NULL) AS campaigns,
       {sql.TOTAL_CLICKS}, {sql.TOTAL_SPEND}, ceil(count(*) / 1e6)::BIGINT AS files_after
FROM fact_store GROUP BY date_str
"""


def refresh_report_after_reload(spark: SparkSession, archive: str) -> DataFrame:
    """Build the campaign report, reload the batch and refresh from the affected partitions only."""
    tables = Archive(spark, archive)
    base_dir = new_folder(spark, "campaign-report")
    report = IncrementalCampaignReport(
        tables.restore_store(), f"{base_dir}/state", f"{base_dir}/csv"
    )
    report.initialize()
    report.reload(tables.records(), RELOAD_TIME)
    return report.publish()


REFRESH_REPORT_AFTER_RELOAD_SQL = f"""
SELECT id, name, {sql.cents(f"sum({sql.SPEND})")} AS total_spend, {sql.TOTAL_CLICKS},
       count(*) AS "rows"
FROM ({RELOAD_STORE_PARTITIONS_SQL}) WHERE clicks IS NOT NULL GROUP BY id, name
"""


def read_store_date_range(
    spark: SparkSession,
    archive: str,
    start_date: date = date(2025, 3, 1),
    end_date: date = date(2025, 3, 31),
) -> DataFrame:
    """Read an inclusive date range from the store, scanning only the matching partitions."""
    return Archive(spark, archive).restore_store().read_range(start_date, end_date)


READ_STORE_DATE_RANGE_SQL = f"""
SELECT {sql.FACT_COLUMNS} FROM fact_store WHERE date_str BETWEEN '2025-03-01' AND '2025-03-31'
"""


def roll_back_load(spark: SparkSession, archive: str) -> DataFrame:
    """Overwrite the batch's date partitions, roll back the load and return the full store."""
    tables = Archive(spark, archive)
    store = tables.restore_store()
    load_with_backup(tables.records(), store, "deliveries", RELOAD_TIME)
    restored_dates = store.undo("deliveries")
    return store.read().withColumn("restored", col("date_str").isin(restored_dates))


ROLL_BACK_LOAD_SQL = f"""
SELECT {sql.FACT_COLUMNS}, date_str IN (SELECT date_str FROM ({DEDUP_EVENTS_SQL})) AS restored
FROM fact_store
"""


def archive_old_days(
    spark: SparkSession, archive: str, cutoff_date: date = date(2025, 3, 15)
) -> DataFrame:
    """Move partitions before the cutoff to cold storage and return monthly totals for both tiers."""
    cold_storage = ColdStorage(
        Archive(spark, archive).restore_store(), new_folder(spark, "cold")
    )
    cold_storage.expire(cutoff_date)
    return cold_storage.report()


ARCHIVE_OLD_DAYS_SQL = f"""
SELECT date_str < '2025-03-15' AS archived,
       if(date_str = 'invalid_date', date_str, left(date_str, 7)) AS month, vendor, id, name,
       count(*) AS "rows", {sql.TOTAL_SPEND}, {sql.TOTAL_CLICKS}, {sql.TOTAL_CONVERSIONS}
FROM {sql.REPORTED_FACTS} GROUP BY ALL
"""


def trace_facts_to_files(spark: SparkSession, archive: str) -> DataFrame:
    """Load the landing files and return each fact's lineage (source file and record)."""
    tables = Archive(spark, archive)
    base_dir = new_folder(spark, "traced")
    store = PartitionedStore(spark, f"{base_dir}/store")
    lineage_store = PartitionedStore(spark, f"{base_dir}/lineage", LINEAGE_SCHEMA)
    arrivals = tables.table("landing_files")
    load_with_lineage(
        tables.restore_landing_folder(), store, lineage_store, arrivals=arrivals
    )
    return lineage_store.read().drop("date_str")


def compare_partition_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Compare partition layouts by skew and by the rows a reload would overwrite or delete."""
    tables = Archive(spark, archive)
    return compare_layouts(tables.facts(), tables.records())


def _layout_sql(name: str, partition_columns: str) -> str:
    return f"""
    SELECT '{name}' AS layout, *
    FROM (
        SELECT count(*) AS partitions, coalesce(max(n), 0) AS largest_rows,
               coalesce(median(n), 0) AS median_rows
        FROM (SELECT count(*) AS n FROM fact_store GROUP BY {partition_columns})
    ), (
        SELECT count(*) AS batch_partitions FROM (SELECT DISTINCT {partition_columns} FROM batch)
    ), (
        SELECT count(*) AS replaced_rows, count(*) - count(k.vendor) AS erased_rows
        FROM fact_store f SEMI JOIN batch b ON {sql.same("f", "b", partition_columns)}
        LEFT JOIN batch k ON {sql.same("f", "k", sql.FACT_KEY)}
    )
    """


COMPARE_PARTITION_KEYS_SQL = f"""
WITH batch AS MATERIALIZED ({DEDUP_EVENTS_SQL})
{"UNION ALL".join(_layout_sql(name, ", ".join(columns)) for name, columns in LAYOUTS.items())}
"""
