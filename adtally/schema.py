"""The fact schema that every vendor's records are mapped to."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

#: The ``date_str`` of facts whose event time is missing or unparseable.
INVALID_DATE = "invalid_date"

LOAD_TIME = "etl_load_utc_ts"

#: Stored fact schema. Timestamps are UTC strings (``yyyy-MM-dd HH:mm:ss``) and spend is in USD.
FACT_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("vendor", StringType()),
        StructField("name", StringType()),
        StructField("platform", StringType()),
        StructField("status", StringType()),
        StructField("region", StringType()),
        StructField("age_group", StringType()),
        StructField("impressions", LongType()),
        StructField("clicks", LongType()),
        StructField("conversions", LongType()),
        StructField("spend", DoubleType()),
        StructField("event_timestamp", StringType()),
        StructField(LOAD_TIME, StringType()),
        StructField("date_str", StringType()),
    ]
)

#: Conformed record schema: the fact schema without the load timestamp.
RECORD_SCHEMA = StructType([field for field in FACT_SCHEMA if field.name != LOAD_TIME])
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)

FACT_KEY = ("vendor", "id", "event_timestamp")
CAMPAIGN_KEY = ("vendor", "id")
LABELS = ("name", "platform", "status", "region", "age_group")
METRICS = ("impressions", "clicks", "conversions", "spend")
