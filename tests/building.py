"""Helpers for building small test DataFrames by specifying only the relevant values."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tests.archives import SCHEMAS

LOAD_TIMESTAMP = "2025-01-01 00:00:00"
RECEIVED_AT = datetime(2025, 3, 5)


def _create_dataframe(
    spark: SparkSession, rows: list[dict], columns: dict
) -> DataFrame:
    arrow_schema = pa.schema(columns)
    spark_schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema), spark_schema)


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame with the named archive table's schema; omitted columns are null."""
    return _create_dataframe(spark, list(rows), SCHEMAS[name])


def make_fact(
    campaign: str | None = "c1", time: str | None = "2025-03-01 10:00:00", **overrides
) -> dict:
    return {
        "id": campaign,
        "vendor": "vendor_a",
        "clicks": 1,
        "event_timestamp": time,
        "etl_load_utc_ts": LOAD_TIMESTAMP,
        "date_str": time[:10] if time else "invalid_date",
        **overrides,
    }


def facts(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "fact_store", *rows)


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build conformed records with ``received_at`` from rows created by ``make_fact``."""
    columns = {**SCHEMAS["fact_store"], "received_at": pa.timestamp("us")}
    received_rows = [{"received_at": RECEIVED_AT, **row} for row in rows]
    return _create_dataframe(spark, received_rows, columns).drop("etl_load_utc_ts")


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
