"""Flattening nested vendor feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType

from adtally.functions.times import received_time
from adtally.operators.flatten import explode_lists, flatten
from adtally.plans import sql_terms as sql
from adtally.schema import METRICS
from adtally.scratch import new_folder
from adtally.sources.archive import Archive
from adtally.sources.lake import land_flattened

_RECORD_PATHS = (
    "campaign_id",
    "campaign_name",
    "vendor_timestamp",
    "platform",
    "status",
    *(f"metrics.{metric}" for metric in METRICS),
    "audience.region",
    "audience.age_group",
)
_OLD_LAYOUT_PATHS = ("region", "age_group", *METRICS)


def _aliases_sql(qualifier: str, prefix: str, paths: tuple[str, ...]) -> str:
    return ", ".join(
        f"{qualifier}.{path} AS {prefix}{path.replace('.', '_')}" for path in paths
    )


def flatten_nested(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten all structs and explode all arrays in vendor A's paginated feed."""
    pages = Archive(spark, archive).table("paged_feed")
    return flatten(pages.withColumn("received_at", received_time()))


FLATTEN_NESTED_SQL = f"""
SELECT page_id, account.code AS account_code, label AS account_labels,
       {_aliases_sql("r", "data_", _RECORD_PATHS)}, interest AS data_audience_interests,
       creative.format AS data_creatives_format, creative.weight AS data_creatives_weight,
       booked AS data_hour_blocks, {sql.format_timestamp("received_at")} AS received_at
FROM paged_feed
LEFT JOIN unnest(account.labels) a(label) ON true
LEFT JOIN unnest(data) b(r) ON true
LEFT JOIN unnest(r.audience.interests) c(interest) ON true
LEFT JOIN unnest(r.creatives) d(creative) ON true
LEFT JOIN unnest(r.hour_blocks) e(block) ON true
LEFT JOIN unnest(block) f(booked) ON true
"""


def land_all_source_fields(spark: SparkSession, archive: str) -> DataFrame:
    """Write every field of vendor A's records to a flat lake table and read it back."""
    campaigns = Archive(spark, archive).table("campaign_feed")
    lake_df = land_flattened(campaigns, new_folder(spark, "lake")).read()
    metadata_columns = ["extra_field", "received_at", "received_day"]
    return lake_df.select(*lake_df.drop(*metadata_columns).columns, *metadata_columns)


LAND_ALL_SOURCE_FIELDS_SQL = f"""
SELECT {_aliases_sql("c", "", _RECORD_PATHS)}, audience_interests,
       {_aliases_sql("c", "", _OLD_LAYOUT_PATHS)},
       {_aliases_sql("c.data", "data_", _RECORD_PATHS)}, data_audience_interests,
       {_aliases_sql("c.data", "data_", _OLD_LAYOUT_PATHS)}, extra_field,
       {sql.format_timestamp("c.received_at")} AS received_at,
       strftime(c.received_at, '%Y-%m-%d') AS received_day
FROM campaign_feed c
LEFT JOIN unnest(c.audience.interests) a(audience_interests) ON true
LEFT JOIN unnest(c.data.audience.interests) b(data_audience_interests) ON true
"""


def flatten_structs(spark: SparkSession, archive: str) -> DataFrame:
    """Flatten vendor A's structs into top-level columns and serialize arrays as JSON."""
    campaigns = Archive(spark, archive).table("campaign_feed")
    flat_df = flatten(
        campaigns.withColumn("received_at", received_time()), open_lists=False
    )
    array_columns = (
        field.name for field in flat_df.schema if isinstance(field.dataType, ArrayType)
    )
    return flat_df.withColumns({name: to_json(name) for name in array_columns})


FLATTEN_STRUCTS_SQL = f"""
SELECT {_aliases_sql("c", "", _RECORD_PATHS)},
       to_json(c.audience.interests)::VARCHAR AS audience_interests,
       {_aliases_sql("c", "", _OLD_LAYOUT_PATHS)}, extra_field,
       {_aliases_sql("c.data", "data_", _RECORD_PATHS)},
       to_json(c.data.audience.interests)::VARCHAR AS data_audience_interests,
       {_aliases_sql("c.data", "data_", _OLD_LAYOUT_PATHS)},
       {sql.format_timestamp("c.received_at")} AS received_at
FROM campaign_feed c
"""


def explode_arrays(spark: SparkSession, archive: str) -> DataFrame:
    """Explode vendor A's interest arrays, both inside and outside the ``data`` envelope.

    A record with no interests keeps one row. A record with both arrays yields their cross product.
    """
    flat_df = flatten(Archive(spark, archive).table("campaign_feed"), open_lists=False)
    fields = ("campaign_id", "vendor_timestamp", "audience_interests")
    return explode_lists(flat_df.select(*fields, *(f"data_{name}" for name in fields)))


EXPLODE_ARRAYS_SQL = """
SELECT c.campaign_id, c.vendor_timestamp, audience_interests,
       c.data.campaign_id AS data_campaign_id, c.data.vendor_timestamp AS data_vendor_timestamp,
       data_audience_interests
FROM campaign_feed c
LEFT JOIN unnest(c.audience.interests) a(audience_interests) ON true
LEFT JOIN unnest(c.data.audience.interests) b(data_audience_interests) ON true
"""
