"""Validating, repairing and auditing vendor feeds and the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from adtally.feeds import CAMPAIGN_FEED, NETWORK_FEED
from adtally.jobs import quarantine
from adtally.operators.conform import union_by_name
from adtally.plans import sql_terms as sql
from adtally.plans.conforming import RECEIVED_RECORDS_SQL, UNION_FEEDS_SQL
from adtally.quality import dates, deliveries, profile, repair
from adtally.schema import LABELS
from adtally.scratch import new_folder
from adtally.sources.archive import Archive
from adtally.sources.store import PartitionedStore


def validate_and_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Store valid records and return the quarantined records with their failed rules."""
    base_dir = new_folder(spark, "validation")
    valid_store = PartitionedStore(spark, f"{base_dir}/store")
    quarantine_store = PartitionedStore(
        spark, f"{base_dir}/quarantine", quarantine.QUARANTINE_SCHEMA
    )
    quarantine.validate_and_quarantine(
        Archive(spark, archive).records(), valid_store, quarantine_store
    )
    return quarantine_store.read()


CHECKED_RECORDS_SQL = f"""
SELECT *, concat_ws(
    ',',
    CASE WHEN id IS NULL OR trim(id, ' ') = '' THEN 'missing_id' END,
    CASE WHEN event_timestamp IS NULL THEN 'invalid_date' END,
    CASE WHEN clicks IS NULL THEN 'missing_clicks' END,
    CASE WHEN spend IS NULL OR NOT isfinite(spend) THEN 'bad_spend' END,
    CASE WHEN impressions < 0 OR clicks < 0 OR conversions < 0 OR spend < 0
         THEN 'negative_metric' END,
    CASE WHEN clicks > impressions THEN 'clicks_over_impressions' END
) AS failed_rules
FROM ({RECEIVED_RECORDS_SQL})
"""

VALIDATE_AND_QUARANTINE_SQL = f"""
SELECT * EXCLUDE (received_at) FROM ({CHECKED_RECORDS_SQL}) WHERE failed_rules <> ''
"""


def release_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Repair quarantined records, store those now valid and return all with a ``released`` flag."""
    tables = Archive(spark, archive)
    base_dir = new_folder(spark, "validation")
    records = union_by_name(
        dates.conform_with_raw_time(tables.table(name), feed)
        for name, feed in (
            ("campaign_feed", CAMPAIGN_FEED),
            ("network_feed", NETWORK_FEED),
        )
    )
    quarantine_store = PartitionedStore(
        spark, f"{base_dir}/quarantine", quarantine.REPAIRABLE_SCHEMA
    )
    quarantine.validate_and_quarantine(
        records, PartitionedStore(spark, f"{base_dir}/store"), quarantine_store
    )
    store = PartitionedStore(spark, f"{base_dir}/store", quarantine.RELEASED_SCHEMA)
    quarantine.release_quarantine(store, quarantine_store, tables.table("repair_rules"))
    dfs_by_status = {
        True: store.read().filter(isnotnull("failed_rules")),
        False: quarantine_store.read(),
    }
    return union_by_name(
        df.select(
            *quarantine.QUARANTINE_SCHEMA.names, lit(is_released).alias("released")
        )
        for is_released, df in dfs_by_status.items()
    )


def repair_with_rules(spark: SparkSession, archive: str) -> DataFrame:
    """Apply the repair rules to all facts, write them to a new store and read it back."""
    tables = Archive(spark, archive)
    repaired_df = repair.repair_labels(tables.facts(), tables.table("repair_rules"))
    store = PartitionedStore(spark, new_folder(spark, "repaired"), repaired_df.schema)
    store.append(repaired_df)
    return store.read()


def _repaired_label_sql(label: str) -> str:
    return f"""coalesce((
        SELECT new_value FROM repair_rules r
        WHERE column_name = '{label}' AND bad_value IS NOT DISTINCT FROM f.{label}
          AND (r.vendor IS NULL OR r.vendor = f.vendor)
        ORDER BY r.vendor NULLS LAST, rule_id LIMIT 1
    ), {label}) AS new_{label}"""


REPAIR_WITH_RULES_SQL = f"""
SELECT id, vendor, {", ".join(f"new_{label} AS {label}" for label in LABELS)},
       impressions, clicks, conversions, spend, event_timestamp, etl_load_utc_ts, date_str,
       {" + ".join(f"(new_{label} IS DISTINCT FROM r.{label})::BIGINT" for label in LABELS)}
           AS repairs
FROM (SELECT *, {", ".join(_repaired_label_sql(label) for label in LABELS)} FROM fact_store f) r
"""


def suggest_repair_rules(spark: SparkSession, archive: str) -> DataFrame:
    """Suggest rules that map a label's case and padding variants to its most frequent form."""
    return repair.suggest_repair_rules(Archive(spark, archive).facts())


SUGGEST_REPAIR_RULES_SQL = f"""
SELECT vendor, column_name, bad_value, first(bad_value) OVER (
           PARTITION BY vendor, column_name, {sql.folded("bad_value")}
           ORDER BY count(*) DESC, bad_value
       ) AS new_value, count(*) AS "rows"
FROM fact_store UNPIVOT (bad_value FOR column_name IN ({", ".join(LABELS)}))
GROUP BY vendor, column_name, bad_value
QUALIFY bad_value <> new_value
"""


def recover_invalid_dates(spark: SparkSession, archive: str) -> DataFrame:
    """Recover invalid dates using fallback formats, defaulting to the received date."""
    tables = Archive(spark, archive)
    feeds = {"campaign_feed": CAMPAIGN_FEED, "network_feed": NETWORK_FEED}
    return dates.recover_days(
        union_by_name(
            dates.find_undated_records(tables.table(name), feed)
            for name, feed in feeds.items()
        )
    )


RECOVER_INVALID_DATES_SQL = rf"""
WITH undated AS (
    SELECT 'vendor_a' AS vendor, coalesce(campaign_id, data.campaign_id) AS id,
           coalesce(vendor_timestamp, data.vendor_timestamp) AS raw_time, received_at
    FROM campaign_feed
    WHERE {sql.parse_vendor_time("vendor_timestamp")} IS NULL
      AND {sql.parse_vendor_time("data.vendor_timestamp")} IS NULL
    UNION ALL
    SELECT 'vendor_b', ad_network_id, report_date, received_at
    FROM network_feed WHERE {sql.report_date("report_date")} IS NULL
),
reread AS (
    SELECT *, coalesce(
        {sql.parse_vendor_time("t")}::TIMESTAMP,
        {sql.report_date("t")}::TIMESTAMP,
        {sql.parse_iso_timestamp("t", r"(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)?")},
        {sql.spelled("t", r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d")},
        {sql.spelled("t", r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y")},
        {sql.spelled("t", r"\d\d\.\d\d\.\d{4}", "%d.%m.%Y")},
        {sql.spelled("t", r"\d{8}", "%Y%m%d")},
        CASE WHEN regexp_full_match(t, '\d{{10}}') THEN make_timestamp(t::BIGINT * 1000000) END
    ) AS found
    FROM (SELECT *, trim(raw_time, ' ') AS t FROM undated)
)
SELECT vendor, id, raw_time, strftime(coalesce(found, received_at), '%Y-%m-%d') AS date_str,
       CASE WHEN found IS NULL THEN 'default' ELSE 'parsed' END AS method
FROM reread
"""


def resolve_ambiguous_dates(spark: SparkSession, archive: str) -> DataFrame:
    """Find vendor A's ambiguous day/month dates and flag misparsed ones using the received date."""
    return dates.find_ambiguous_dates(Archive(spark, archive).table("campaign_feed"))


RESOLVE_AMBIGUOUS_DATES_SQL = rf"""
WITH readings AS (
    SELECT *,
           {sql.spelled("raw_time", r"\d\d-\d\d-\d{4}", "%m-%d-%Y")}::DATE AS by_month,
           {sql.spelled("raw_time", r"\d\d-\d\d-\d{4}", "%d-%m-%Y")}::DATE AS by_day
    FROM (
        SELECT coalesce(campaign_id, data.campaign_id) AS id, received_at::DATE AS arrival,
               coalesce(vendor_timestamp, data.vendor_timestamp) AS raw_time
        FROM campaign_feed
    )
)
SELECT id, raw_time, arrival::VARCHAR AS received_day, by_month::VARCHAR AS month_first,
       by_day::VARCHAR AS day_first, if(misfiled, by_day, by_month)::VARCHAR AS likely_day, misfiled
FROM (SELECT *, abs(by_day - arrival) < abs(by_month - arrival) AS misfiled FROM readings)
WHERE by_month <> by_day
"""


def delivery_lag(spark: SparkSession, archive: str) -> DataFrame:
    """Measure the lag between event time and received time per vendor and day."""
    return dates.delivery_lag(Archive(spark, archive).records("received_at"))


DELIVERY_LAG_SQL = f"""
SELECT vendor, date_str, count(*) AS records, count(*) FILTER (waited > 172800) AS late_records,
       count(*) FILTER (waited < 0) AS future_records,
       list_sort(list(waited))[(count(*) + 1) // 2] AS median_lag,
       list_sort(list(waited))[(count(*) * 95 + 99) // 100] AS p95_lag, max(waited) AS max_lag
FROM (
    SELECT *, date_diff('second', event_timestamp::TIMESTAMP, received_at) AS waited
    FROM ({RECEIVED_RECORDS_SQL}) WHERE event_timestamp IS NOT NULL
)
GROUP BY vendor, date_str
"""


def missing_report_days(spark: SparkSession, archive: str) -> DataFrame:
    """Find the days on which a network's report is missing from the store."""
    return dates.find_missing_report_days(Archive(spark, archive).facts())


MISSING_REPORT_DAYS_SQL = """
WITH reported AS (
    SELECT DISTINCT id, TRY_CAST(date_str AS DATE) AS day FROM fact_store
    WHERE vendor = 'vendor_b' AND id IS NOT NULL AND date_str <> 'invalid_date'
)
SELECT id, (day + 1)::VARCHAR AS gap_start, (next_day - 1)::VARCHAR AS gap_end,
       next_day - day - 1 AS missing_days
FROM (SELECT *, lead(day) OVER (PARTITION BY id ORDER BY day) AS next_day FROM reported)
WHERE next_day - day > 1
"""


def data_health_by_day(spark: SparkSession, archive: str) -> DataFrame:
    """Count missing values, negative metrics and duplicate keys per vendor and day."""
    return profile.data_health_by_day(Archive(spark, archive).facts())


DATA_HEALTH_BY_DAY_SQL = """
SELECT vendor, date_str, count(*) AS "rows", count(*) - count(id) AS missing_id,
       count(*) - count(region) AS missing_region, count(*) - count(clicks) AS missing_clicks,
       count(*) FILTER (no_spend) AS missing_spend, count(*) FILTER (negative) AS negative_rows,
       count(*) - count(DISTINCT [id, event_timestamp]) AS surplus_rows,
       count(*) FILTER (
           id IS NOT NULL AND region IS NOT NULL AND clicks IS NOT NULL
           AND NOT no_spend AND negative IS NOT TRUE
       ) / count(*) AS healthy_share
FROM (
    SELECT *, spend IS NULL OR isnan(spend) AS no_spend,
           impressions < 0 OR clicks < 0 OR conversions < 0 OR spend < 0 AS negative
    FROM fact_store
)
GROUP BY vendor, date_str
"""


def profile_store_columns(spark: SparkSession, archive: str) -> DataFrame:
    """Profile each text column of the store per vendor."""
    return profile.profile_text_columns(Archive(spark, archive).facts())


PROFILE_STORE_COLUMNS_SQL = f"""
WITH cells AS (
    SELECT vendor, column_name, cell, count(cell) OVER (PARTITION BY vendor, column_name, cell) AS n
    FROM fact_store UNPIVOT INCLUDE NULLS (cell FOR column_name IN (id, {", ".join(LABELS)}))
)
SELECT vendor, column_name, count(*) AS "rows", count(*) - count(cell) AS "nulls",
       count(DISTINCT cell) AS distinct_values,
       count(DISTINCT {sql.folded("cell")}) AS folded_values, max(length(cell)) AS max_length,
       first(cell ORDER BY n DESC, cell) AS top_value, max(n) AS top_rows
FROM cells GROUP BY vendor, column_name
"""


def alias_usage(spark: SparkSession, archive: str) -> DataFrame:
    """Report which of vendor A's fields populates each fact column and how often they conflict."""
    return deliveries.count_alias_usage(
        Archive(spark, archive).table("campaign_feed"), CAMPAIGN_FEED
    )


def _column_usage_sql(column: str, paths: tuple[str, ...]) -> str:
    def cast_field(path: str) -> str:
        if column == "event_timestamp":
            return sql.parse_vendor_time(path)
        if column in ("id", *LABELS) or "metrics." in path:
            return path
        return sql.amount(path) if column == "spend" else sql.count(path)

    values = ", ".join(cast_field(path) for path in paths)
    when_clauses = " ".join(
        f"WHEN v[{n}] IS NOT NULL THEN '{path}'" for n, path in enumerate(paths, 1)
    )
    return f"""
    SELECT '{column}' AS column_name, CASE {when_clauses} ELSE 'none' END AS source,
           count(*) AS records, count(*) FILTER (list_unique(v) > 1) AS overruled
    FROM (SELECT [{values}] AS v FROM campaign_feed) GROUP BY source
    """


ALIAS_USAGE_SQL = "UNION ALL".join(
    _column_usage_sql(*source) for source in CAMPAIGN_FEED.sources.items()
)


def duplicate_conflicts(spark: SparkSession, archive: str) -> DataFrame:
    """List duplicate keys whose records have conflicting values."""
    return deliveries.find_duplicate_conflicts(Archive(spark, archive).records())


DUPLICATE_CONFLICTS_SQL = f"""
SELECT {sql.FACT_KEY}, count(*) AS records, count(DISTINCT row({sql.CONTENT_COLUMNS})) AS versions,
       min(clicks) AS min_clicks, max(clicks) AS max_clicks,
       min(spend) FILTER (NOT isnan(spend)) AS min_spend,
       max(spend) FILTER (NOT isnan(spend)) AS max_spend
FROM ({UNION_FEEDS_SQL}) GROUP BY {sql.FACT_KEY} HAVING versions > 1
"""


def reconcile_load_stages(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile source record counts, clicks and spend by vendor and load outcome."""
    return deliveries.reconcile_load_stages(Archive(spark, archive).records())


RECONCILE_LOAD_STAGES_SQL = f"""
SELECT vendor, outcome, count(*) AS records, {sql.TOTAL_CLICKS}, {sql.TOTAL_SPEND}
FROM (
    SELECT *, CASE WHEN rank() OVER best_first > 1 THEN 'overruled'
                   WHEN row_number() OVER best_first > 1 THEN 'repeat'
                   WHEN clicks IS NULL THEN 'no_clicks'
                   WHEN event_timestamp IS NULL THEN 'reported_undated'
                   ELSE 'reported' END AS outcome
    FROM ({UNION_FEEDS_SQL})
    WINDOW best_first AS (PARTITION BY {sql.FACT_KEY} ORDER BY {sql.DEDUP_ORDER})
)
GROUP BY vendor, outcome
"""


def check_reported_ctr(spark: SparkSession, archive: str) -> DataFrame:
    """Check vendor B's reported click-through rate against its clicks and impressions."""
    return deliveries.check_reported_ctr(Archive(spark, archive).table("network_feed"))


CHECK_REPORTED_CTR_SQL = f"""
SELECT ad_network_id, count(*) AS "rows", count(gap) AS checked,
       count(*) FILTER (gap > 0.001) AS mismatches,
       mismatches / nullif(checked, 0) AS mismatch_share
FROM (
    SELECT ad_network_id, {sql.count("impressions")} AS shown, {sql.amount("ctr")} AS rate,
           CASE WHEN shown > 0 AND isfinite(rate)
                THEN abs(rate - {sql.count("clicks")} / shown) END AS gap
    FROM network_feed
)
GROUP BY ad_network_id
"""
