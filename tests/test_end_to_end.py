"""End-to-end tests of the main job and CLI, from synthetic landing files to CSV reports."""

import csv
import json
import os
from dataclasses import asdict

import pytest

from adtally import NETWORK_FEED, PartitionedStore, load_and_report, publish_reports
from adtally.analytics.reports import numbered_campaign_report
from adtally.cli import main
from adtally.session import session_settings
from adtally.sources.report_files import write_report
from tests.building import make_fact, facts

SAMPLE_CAMPAIGN = {
    "campaign_id": "c1",
    "campaign_name": "Lantern, large",
    "vendor_timestamp": "2025-03-01T23:30:00-02",
    "metrics": {
        "impressions": 900,
        "clicks": 30,
        "conversions": 3,
        "spend": 12500000.5,
    },
    "audience": {"region": "North", "interests": ["tea", "maps"]},
}
CAMPAIGNS = [
    SAMPLE_CAMPAIGN,
    SAMPLE_CAMPAIGN,
    {
        "campaign_id": "c2",
        "vendor_timestamp": "2025-03-",
        "clicks": "4",
        "audience": None,
    },
    {"campaign_id": "c3", "vendor_timestamp": "2025-03-01", "metrics": {"spend": 99.0}},
    {
        "data": {
            "campaign_id": "c4",
            "campaign_name": " Kettle ",
            "vendor_timestamp": "28-02-2025",
            "metrics": {"clicks": 0, "conversions": None, "spend": 0.1},
        }
    },
]
NETWORKS = """\
report_date,ad_network_id,network_name,device_type,region,impressions,clicks,spend_usd
03/01/2025,n1,Harbor,"Phone, Tablet",South,100,7,3.25
03/01/25,n1,Harbor,Phone,North,50,2,1.00
2025/03/02,n1,Harbor,Phone,,80,5,
"""
EXPECTED_REPORTS = {
    "totals_by_vendor": [
        "vendor,total_spend,total_clicks,campaigns",
        "vendor_a,12500000.6,34,3",
        "vendor_b,3.25,12,1",
    ],
    "totals_by_campaign": [
        "id,name,total_spend,total_clicks,rows",
        'c1,"Lantern, large",12500000.5,30,1',
        "c2,,0.0,4,1",
        "c4, Kettle ,0.1,0,1",
        "n1,Harbor,3.25,12,2",
    ],
    "totals_by_day_vendor": [
        "event_timestamp,vendor,name,total_spend,total_clicks,total_conversions",
        "2025-02-28 00:00:00,vendor_a, Kettle ,0.1,0,0",
        "2025-03-01 00:00:00,vendor_b,Harbor,3.25,7,0",
        "2025-03-02 00:00:00,vendor_b,Harbor,0.0,5,0",
        '2025-03-02 01:30:00,vendor_a,"Lantern, large",12500000.5,30,3',
        ",vendor_a,,0.0,4,0",
    ],
    "count_of_invalid_dates": ["vendor,id,name,rows", "vendor_a,c2,,1"],
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "campaigns.json").write_text(json.dumps(CAMPAIGNS, indent=2))
    (landing_dir / "networks.csv").write_text(NETWORKS)
    return landing_dir


def command(spark, tmp_path, subcommand, *path_options):
    return main(
        [subcommand, *(f"--{option}={tmp_path / option}" for option in path_options)],
        spark,
    )


def read_report_lines(reports_dir):
    return {
        report.name: [
            line
            for part in sorted(report.glob("*.csv"))
            for line in part.read_text().splitlines()
        ]
        for report in reports_dir.iterdir()
    }


def test_run_is_idempotent(spark, tmp_path, landing):
    for _ in range(2):
        assert command(spark, tmp_path, "run", "landing", "store", "reports") == 0
        assert read_report_lines(tmp_path / "reports") == EXPECTED_REPORTS
    partitions = PartitionedStore(spark, str(tmp_path / "store")).days()
    assert partitions == ["2025-02-28", "2025-03-01", "2025-03-02", "invalid_date"]


@pytest.mark.parametrize("load", [("load",), ("catch-up", "progress")])
def test_pipeline_steps_can_run_separately(spark, tmp_path, landing, load):
    assert command(spark, tmp_path, *load, "landing", "store") == 0
    assert command(spark, tmp_path, "compact", "store") == 0
    assert command(spark, tmp_path, "report", "store", "reports") == 0
    assert read_report_lines(tmp_path / "reports") == EXPECTED_REPORTS


def test_landing_files_can_be_checked_and_split_without_loading(
    spark, tmp_path, landing
):
    (landing / "notes.txt").write_text("not a delivery")
    assert command(spark, tmp_path, "check", "landing", "reports") == 0
    assert read_report_lines(tmp_path / "reports")["landed_files"][1:] == [
        "campaigns.json,vendor_a,5,ok,",
        "networks.csv,vendor_b,3,ok,",
        "notes.txt,,0,ignored,",
    ]
    assert command(spark, tmp_path, "split", "landing", "output") == 0
    assert spark.read.json(str(tmp_path / "output")).count() == len(CAMPAIGNS)


def test_expire_removes_partitions_before_cutoff(spark, tmp_path, landing):
    assert command(spark, tmp_path, "load", "landing", "store") == 0
    options = [f"--{name}={tmp_path / name}" for name in ("store", "cold")]
    assert main(["expire", *options, "--before=2025-03-02"], spark) == 0
    assert PartitionedStore(spark, str(tmp_path / "store")).days() == [
        "2025-03-02",
        "invalid_date",
    ]


def test_published_report_is_read_from_its_output_files(spark, tmp_path):
    for name, report_df in publish_reports(
        facts(spark, make_fact()), str(tmp_path)
    ).items():
        assert {path.split("/")[-2] for path in report_df.inputFiles()} == {name}


def test_loads_feeds_from_config_file(spark, tmp_path, landing):
    (tmp_path / "feeds").write_text(
        json.dumps([{**asdict(NETWORK_FEED), "vendor": "vendor_c"}])
    )
    assert command(spark, tmp_path, "run", "landing", "store", "reports", "feeds") == 0
    assert read_report_lines(tmp_path / "reports")["totals_by_vendor"][1:] == [
        "vendor_c,3.25,12,1"
    ]


def test_runs_plan_by_name(spark, tmp_path, awkward_archive):
    options = ["--name=reports.totals_by_vendor", f"--archive={awkward_archive}"]
    assert main(["plan", *options, f"--output={tmp_path / 'result'}"], spark) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_catch_up_ingests_files_with_old_modification_times(spark, tmp_path, landing):
    assert command(spark, tmp_path, "catch-up", "landing", "store", "progress") == 0
    (landing / "old.json").write_text('{"campaign_id": "old"}')
    os.utime(landing / "old.json", (10**9, 10**9))
    assert command(spark, tmp_path, "catch-up", "landing", "store", "progress") == 0
    assert (
        PartitionedStore(spark, str(tmp_path / "store"))
        .read()
        .filter("id = 'old'")
        .count()
        == 1
    )


def test_feed_without_files_adds_no_rows(spark, tmp_path, landing):
    (landing / "campaigns.json").unlink()
    assert command(spark, tmp_path, "run", "landing", "store", "reports") == 0
    reports = read_report_lines(tmp_path / "reports")
    assert reports["totals_by_vendor"][1:] == ["vendor_b,3.25,12,1"]
    assert reports["count_of_invalid_dates"] == ["vendor,id,name,rows"]


@pytest.mark.parametrize("exists", [False, True])
def test_writes_nothing_when_landing_dir_is_empty_or_missing(spark, tmp_path, exists):
    dirs = [tmp_path / name for name in ("landing", "store", "reports")]
    if exists:
        dirs[0].mkdir()
    assert load_and_report(spark, *map(str, dirs)) == {}
    assert list(tmp_path.iterdir()) == dirs[:exists]


def test_failed_load_exits_nonzero_without_publishing(spark, tmp_path, landing):
    (tmp_path / "store").write_text("a file stands where the store's folder should be")
    assert command(spark, tmp_path, "run", "landing", "store", "reports") == 1
    assert not (tmp_path / "reports").exists()


def test_report_fails_without_publishing_when_store_is_missing(spark, tmp_path):
    assert command(spark, tmp_path, "report", "store", "reports") == 1
    assert not (tmp_path / "reports").exists()


def test_report_part_files_preserve_row_order_when_sorted_by_name(spark, tmp_path):
    ids = [f"{number:03}" for number in range(300)]
    facts_df = facts(
        spark,
        make_fact(None),
        *(make_fact(campaign_id) for campaign_id in reversed(ids)),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_report(numbered_campaign_report(facts_df), str(tmp_path), "numbered")
        publish_reports(facts_df, str(tmp_path))

    def read_column(report, column):
        parts = sorted((tmp_path / report).glob("*.csv"))
        assert len(parts) > 1
        readers = (csv.DictReader(part.read_text().splitlines()) for part in parts)
        return [row[column] for reader in readers for row in reader]

    assert (
        read_column("totals_by_campaign", "id")
        == read_column("numbered", "id")
        == [*ids, ""]
    )
    assert read_column("numbered", "position") == [
        str(number) for number in range(1, 302)
    ]
