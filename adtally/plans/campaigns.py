"""Campaign history and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import history, identity
from adtally.plans import sql_terms as sql
from adtally.schema import FACT_KEY, LABELS
from adtally.sources.archive import Archive

_FILLED_LABELS = ("name", "platform", "status")


def latest_campaign_state(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per campaign with the latest non-null value of each label."""
    return history.get_latest_campaign_state(Archive(spark, archive).facts())


def _latest_label_sql(label: str) -> str:
    order_by = f"event_timestamp DESC NULLS LAST, {label} DESC"
    return f"first({label} ORDER BY {order_by}) FILTER ({label} IS NOT NULL)"


LATEST_CAMPAIGN_STATE_SQL = f"""
SELECT vendor, id, {", ".join(f"{_latest_label_sql(label)} AS {label}" for label in LABELS)},
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen, count(*) AS "rows"
FROM fact_store WHERE id IS NOT NULL GROUP BY vendor, id
"""


def campaign_status_history(spark: SparkSession, archive: str) -> DataFrame:
    """Build each campaign's status history as validity intervals (SCD Type 2)."""
    return history.campaign_status_history(Archive(spark, archive).facts())


CAMPAIGN_STATUS_HISTORY_SQL = """
WITH moments AS (
    SELECT vendor, id, event_timestamp, max(status) AS status FROM fact_store
    WHERE id IS NOT NULL AND status IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY vendor, id, event_timestamp
),
runs AS (
    SELECT vendor, id, status, min(event_timestamp) AS valid_from, count(*) AS observations
    FROM (
        SELECT *, row_number() OVER (PARTITION BY vendor, id ORDER BY event_timestamp)
                - row_number() OVER (PARTITION BY vendor, id, status ORDER BY event_timestamp)
                  AS run
        FROM moments
    )
    GROUP BY vendor, id, status, run
)
SELECT vendor, id, valid_from,
       lead(valid_from) OVER (PARTITION BY vendor, id ORDER BY valid_from) AS valid_to,
       status, observations
FROM runs
"""


def fill_missing_attributes(spark: SparkSession, archive: str) -> DataFrame:
    """Forward-fill null name, platform and status values as of each fact's event time."""
    facts = Archive(spark, archive).facts().select(*FACT_KEY, "clicks", *_FILLED_LABELS)
    return history.fill_missing_attributes(facts, _FILLED_LABELS)


def _forward_fill_sql(label: str) -> str:
    observed = f"CASE WHEN {label} IS NOT NULL THEN [event_timestamp, {label}] END"
    return f"coalesce({label}, if(placed, (max({observed}) OVER so_far)[2], NULL)) AS new_{label}"


FILL_MISSING_ATTRIBUTES_SQL = f"""
SELECT {sql.FACT_KEY}, clicks, new_name AS name, new_platform AS platform, new_status AS status,
       list_count([new_name, new_platform, new_status])
           - list_count([f.name, f.platform, f.status]) AS filled
FROM (
    SELECT *, {", ".join(_forward_fill_sql(label) for label in _FILLED_LABELS)}
    FROM (SELECT *, id IS NOT NULL AND event_timestamp IS NOT NULL AS placed FROM fact_store)
    WINDOW so_far AS (PARTITION BY vendor, id, placed ORDER BY event_timestamp)
) f
"""


def similar_campaign_names(spark: SparkSession, archive: str) -> DataFrame:
    """Find near-duplicate campaign names."""
    return identity.find_similar_campaign_names(Archive(spark, archive).facts())


def link_renamed_campaigns(spark: SparkSession, archive: str) -> DataFrame:
    """Group campaign IDs into families: connected components linked by shared names."""
    return identity.link_renamed_campaigns(Archive(spark, archive).facts())


LINK_RENAMED_CAMPAIGNS_SQL = """
WITH RECURSIVE named AS (SELECT DISTINCT vendor, id, name FROM fact_store WHERE id IS NOT NULL),
links AS (
    SELECT DISTINCT a.vendor, a.id, b.id AS other
    FROM named a JOIN named b ON a.vendor = b.vendor AND a.name = b.name AND a.name <> ''
),
reached AS (
    SELECT vendor, id, id AS member FROM named
    UNION
    SELECT r.vendor, r.id, l.other
    FROM reached r JOIN links l ON l.vendor = r.vendor AND l.id = r.member
)
SELECT vendor, id, min(member) AS family_id, count(DISTINCT member) AS family_size
FROM reached GROUP BY vendor, id
"""


def totals_by_family(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate spend and clicks per family of renamed and recreated campaigns."""
    return identity.totals_by_family(Archive(spark, archive).facts())


TOTALS_BY_FAMILY_SQL = f"""
SELECT vendor, family_id, count(DISTINCT id) AS campaigns, {sql.TOTAL_SPEND}, {sql.TOTAL_CLICKS},
       count(*) AS "rows"
FROM {sql.REPORTED_FACTS} LEFT JOIN ({LINK_RENAMED_CAMPAIGNS_SQL}) USING (vendor, id)
GROUP BY vendor, family_id
"""
