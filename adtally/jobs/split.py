"""Split whole-file JSON into small JSON Lines files that can be read in parallel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from adtally.feeds import CAMPAIGN_FEED, Feed
from adtally.functions.numbers import sum_metrics
from adtally.operators.conform import conform
from adtally.session import small_file_settings
from adtally.sources.json_files import (
    json_records,
    read_json_lines,
    with_text_fields,
    write_json_lines,
)
from adtally.sources.landing import read_pieces


def split_json_files(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    feed: Feed = CAMPAIGN_FEED,
    records_per_file: int = 5_000,
) -> None:
    """Write all records of well-formed files intact to a new folder, partitioned by event date."""
    if feed.file_format != "json" or feed.list_paths:
        raise ValueError(
            f"{feed.vendor}: only JSON with one event per record can be split by day"
        )
    records = json_records(read_pieces(spark, landing_folder, feed).select("content"))
    conformed_df = conform(with_text_fields(records, feed.paths), feed, keep=["record"])
    with small_file_settings(spark):
        write_json_lines(conformed_df, output_folder, records_per_file)


def read_split_files(
    spark: SparkSession, folder: str, feed: Feed = CAMPAIGN_FEED
) -> DataFrame:
    """Read split files as conformed records, ready to load, each with its ``file_path``."""
    records = with_text_fields(read_json_lines(spark, folder), feed.paths)
    return conform(records, feed, keep=["file_path"])


def split_summary(records: DataFrame) -> DataFrame:
    """Return daily control totals for the output of ``read_split_files``."""
    return (
        records.groupBy("date_str", "id", "file_path")
        .agg(count("*").alias("records"), *sum_metrics("clicks"))
        .groupBy("date_str")
        .agg(
            F.sum("records").alias("records"),
            count_distinct("id").alias("campaigns"),
            F.sum("total_clicks").alias("total_clicks"),
            count_distinct("file_path").alias("files"),
        )
    )
