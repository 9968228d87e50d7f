"""Pre-load validation and schema drift checks for landing files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count,
    exists,
    isnull,
    lit,
    nullif,
    sha2,
    size,
    struct,
    when,
)

from adtally.feeds import STANDARD_FEEDS, Feed
from adtally.functions.numbers import count_or_zero
from adtally.functions.times import timestamp_to_instant, format_instant
from adtally.operators.json_values import json_values
from adtally.operators.lookup import join_on
from adtally.scratch import materialize
from adtally.sources.csv_files import split_raw_cells, with_csv_lines
from adtally.sources.json_files import json_records, with_json_records
from adtally.sources.landing import belongs_to, without_byte_order_mark


def _with_parse_status(files: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse each file using its first matching feed, and add a vendor, record count and status."""
    routes = (
        when(
            belongs_to(feed),
            struct(
                lit(feed.vendor).alias("vendor"),
                lit(feed.file_format).alias("format"),
                lit(list(feed.paths)).alias("paths"),
            ),
        )
        for feed in feeds
    )
    routed = files.withColumn("feed", coalesce(*routes))
    is_json = col("feed.format") == "json"
    is_csv = col("feed.format") == "csv"
    text = without_byte_order_mark("content")
    parsed = with_csv_lines(
        with_json_records(routed, when(is_json, text)), when(is_csv, text)
    )

    record_count = count_or_zero(
        coalesce(array_size("json_records"), array_size("csv_lines"))
    )
    is_ragged = exists(
        "csv_lines", lambda line: size(split_raw_cells(line)) != size("csv_header")
    )
    status = (
        when(isnull("feed"), "ignored")
        .when(is_json & isnull("json_records"), "malformed")
        .when(record_count == 0, "empty")
        .when(
            array_size(array_except("feed.paths", "csv_header")) > 0, "missing_columns"
        )
        .when(is_ragged, "ragged")
        .otherwise("ok")
    )
    return parsed.withColumns(
        {
            "vendor": col("feed.vendor"),
            "records": record_count.cast("bigint"),
            "verdict": status,
        }
    )


def check_landing_files(
    files: DataFrame, feeds: Sequence[Feed] = STANDARD_FEEDS
) -> DataFrame:
    """Return each file's vendor, record count and parse status, and flag duplicate files.

    ``copy_of`` names the earliest file with the same content. Contents are read once and
    compared by their SHA-256 digests, so they are never shuffled.
    """
    output_cols = ["file_name", "vendor", "records", "verdict"]
    checked = materialize(
        _with_parse_status(files, feeds).select(
            *output_cols, "received_at", sha2("content", 256).alias("digest")
        )
    )
    originals = checked.groupBy("digest").agg(
        F.min(struct("received_at", "file_name"))["file_name"].alias("original")
    )
    return join_on(checked, originals, ["digest"]).select(
        *output_cols, nullif("original", "file_name").alias("copy_of")
    )


def json_schema_drift(files: DataFrame) -> DataFrame:
    """Report the field paths and types in JSON files, and when each was first and last seen."""
    values = json_values(json_records(files).drop("record_no"))
    counts_per_file = values.groupBy(
        col("field").alias("path"),
        "kind",
        "file_name",
        timestamp_to_instant("received_at").alias("at"),
    ).count()
    return (
        counts_per_file.groupBy("path", "kind")
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("files"),
            format_instant(F.min("at")).alias("first_received"),
            format_instant(F.max("at")).alias("last_received"),
        )
        .withColumn("mixed_kinds", count("*").over(Window.partitionBy("path")) > 1)
    )
