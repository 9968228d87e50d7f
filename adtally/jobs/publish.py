"""Publish reports as CSV."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from adtally.analytics.reports import STANDARD_REPORTS, Report
from adtally.operators.conform import union_by_name
from adtally.session import create_empty_df, run_concurrently
from adtally.sources.report_files import read_report, write_report

logger = logging.getLogger(__name__)

_COMBINED_REPORT_SCHEMA = (
    "report string, vendor string, id string, name string, event_timestamp string,"
    " total_spend double, total_clicks bigint, total_conversions bigint, campaigns bigint,"
    " rows bigint"
)


def publish_report(facts: DataFrame, folder: str, report: Report) -> DataFrame:
    """Overwrite ``<folder>/<report name>`` and return the report read back from that path."""
    report_df = report.sorted_rows(facts)
    write_report(report_df, folder, report.name)
    logger.info("Published %s in %s", report.name, folder)
    return read_report(facts.sparkSession, folder, report.name, report_df.schema)


def publish_reports(
    facts: DataFrame, folder: str, reports: Sequence[Report] = STANDARD_REPORTS
) -> dict[str, DataFrame]:
    """Publish reports concurrently and return their DataFrames by report name."""
    actions = [partial(publish_report, facts, folder, report) for report in reports]
    published_dfs = run_concurrently(facts.sparkSession, *actions)
    return {report.name: df for report, df in zip(reports, published_dfs)}


def union_reports(spark: SparkSession, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the standard reports, labeled by ``report``, filling missing columns with null."""
    labeled_dfs = (df.withColumn("report", lit(name)) for name, df in reports.items())
    return union_by_name(
        [
            create_empty_df(spark, StructType.fromDDL(_COMBINED_REPORT_SCHEMA)),
            *labeled_dfs,
        ]
    )
