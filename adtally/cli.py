"""Command-line interface, run with ``python -m adtally <command>`` or ``spark-submit``."""

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from adtally.analytics.reports import Report
from adtally.feeds import STANDARD_FEEDS, read_feeds
from adtally.jobs.compact import compact
from adtally.jobs.load import load_and_report, load_landing_folder
from adtally.jobs.publish import publish_report, publish_reports
from adtally.jobs.retention import ColdStorage
from adtally.jobs.split import split_json_files
from adtally.quality.landed_files import check_landing_files
from adtally.session import build_session, small_file_settings
from adtally.sources.filesystem import FileSystem
from adtally.sources.landing import read_files
from adtally.sources.store import PartitionedStore
from adtally.streaming.runner import StreamRunner
from adtally.streaming.stores import FileIngestionStream

logger = logging.getLogger(__name__)

_OPTION_HELP = {
    "landing": "the folder in which the vendors' files arrive",
    "store": "the folder of the partitioned fact store",
    "reports": "the folder for the CSV reports",
    "cold": "the folder for expired facts and their totals",
    "before": "the first day to keep, as yyyy-mm-dd",
    "output": "a new folder for the result",
    "progress": "the folder in which the stream saves its position",
    "archive": "the folder of archived tables",
    "name": "a plan's module and name, such as quality.delivery_lag",
    "feeds": "a JSON file that describes the feeds to use instead of vendor A's and B's",
}
_OPTION_KWARGS = {
    "feeds": {"type": read_feeds, "default": STANDARD_FEEDS},
    "before": {"type": date.fromisoformat, "required": True},
}


def _open_existing_store(spark: SparkSession, path: str) -> PartitionedStore:
    # A missing store reads as empty, so a mistyped path would otherwise publish empty reports.
    if not FileSystem(spark).exists(path):
        raise FileNotFoundError(f"There is no store in {path}")
    return PartitionedStore(spark, path)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Load the landing folder into the store, then publish the reports."""
    load_and_report(
        spark, options.landing, options.store, options.reports, options.feeds
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load the landing folder, replacing the days that it contains."""
    load_landing_folder(
        options.landing, PartitionedStore(spark, options.store), options.feeds
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Publish the reports over the whole store."""
    publish_reports(_open_existing_store(spark, options.store).read(), options.reports)


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load new facts from files that have landed since the last catch-up."""
    stream = FileIngestionStream(PartitionedStore(spark, options.store), options.feeds)
    with small_file_settings(spark):
        stream.start(
            stream.watch(options.landing), StreamRunner(options.progress)
        ).awaitTermination()


def _check(spark: SparkSession, options: Namespace) -> None:
    """Publish validation results for each landed file, without loading any."""
    check_files = partial(check_landing_files, feeds=options.feeds)
    report = Report("landed_files", check_files, ("file_name",))
    publish_report(read_files(spark, options.landing), options.reports, report)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the store's small files."""
    compact(_open_existing_store(spark, options.store))


def _expire(spark: SparkSession, options: Namespace) -> None:
    """Move expired date partitions to cold storage and save their monthly totals."""
    ColdStorage(_open_existing_store(spark, options.store), options.cold).expire(
        options.before
    )


def _split(spark: SparkSession, options: Namespace) -> None:
    """Split vendor A's whole-file JSON into line-delimited files by event day."""
    split_json_files(spark, options.landing, options.output)


def _run_plan(spark: SparkSession, options: Namespace) -> None:
    """Run any plan over an archive and save its result as Parquet."""
    plan = pkgutil.resolve_name(f"adtally.plans.{options.name}")
    plan(spark, options.archive).write.parquet(options.output)


_COMMANDS = {
    "run": (_run, ("landing", "store", "reports", "feeds")),
    "load": (_load, ("landing", "store", "feeds")),
    "report": (_report, ("store", "reports")),
    "catch-up": (_catch_up, ("landing", "store", "progress", "feeds")),
    "check": (_check, ("landing", "reports", "feeds")),
    "compact": (_compact, ("store",)),
    "expire": (_expire, ("store", "cold", "before")),
    "split": (_split, ("landing", "output")),
    "plan": (_run_plan, ("name", "archive", "output")),
}


def _build_argument_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="adtally", description="Load and report on ad figures."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__)
        subparser.set_defaults(job=job)
        for option in options:
            kwargs = _OPTION_KWARGS.get(option, {"required": True})
            subparser.add_argument(f"--{option}", help=_OPTION_HELP[option], **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0 for success and 1 for failure."""
    options = _build_argument_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    try:
        options.job(spark or build_session(f"adtally {options.command}"), options)
    except Exception:
        logger.exception("The %s command failed", options.command)
        return 1
    return 0
