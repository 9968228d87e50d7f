"""Tests for streaming jobs with out-of-order input, query restarts and replayed micro-batches."""

import math
from datetime import datetime

import pytest

from adtally import PartitionedStore
from adtally.jobs import merge
from adtally.session import session_settings
from adtally.streaming.flights import CampaignFlights
from adtally.streaming.reports import (
    HourlyPlatformTotals,
    RestatedDailyTotals,
    VendorTotals,
)
from adtally.streaming.runner import StreamRunner
from adtally.streaming.stores import InsertOnlyStream, UpsertStream, ValidatingStream
from tests.building import make_fact, get_executed_plan, records
from tests.comparing import assert_same_rows

EARLY = datetime(2025, 3, 2)
LATE = datetime(2025, 4, 1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield rows to a streaming job, then replay the last batch as if its commit had been lost."""
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = tmp_path / "progress"

    def run_with_replay(job, *rows):
        batch_df = records(spark, *rows)
        batch_df.write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(batch_df.schema).parquet(input_dir)
        job.start(stream_df, StreamRunner(str(checkpoint_dir))).awaitTermination()
        last_batch_id = max(
            int(path.name) for path in checkpoint_dir.glob("commits/[0-9]*")
        )
        for path in checkpoint_dir.glob(f"commits/*{last_batch_id}*"):
            path.unlink()
        replay_query = job.start(stream_df, StreamRunner(str(checkpoint_dir)))
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0]["batchId"] == last_batch_id

    return run_with_replay


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


def test_insert_only_stream_keeps_first_record_per_key(spark, deliver, folder):
    job = InsertOnlyStream(PartitionedStore(spark, folder))
    deliver(job, make_fact("a", clicks=1), make_fact(None, None, clicks=1))
    deliver(
        job,
        make_fact("a", clicks=2),
        make_fact(None, None, clicks=2),
        make_fact("b", clicks=2),
    )
    assert_same_rows(
        job.store.read().select("id", "clicks"), [("a", 1), (None, 1), ("b", 2)]
    )


def test_upsert_stream_keeps_latest_record_per_key(spark, deliver, folder):
    job = UpsertStream(spark, folder)
    deliver(
        job,
        make_fact("a", clicks=1, received_at=LATE),
        make_fact("b", clicks=9, received_at=EARLY),
    )
    deliver(
        job,
        make_fact("a", clicks=9, received_at=EARLY),
        make_fact("b", clicks=2, received_at=LATE),
    )
    assert_same_rows(job.store.read().select("id", "clicks"), [("a", 1), ("b", 2)])


def test_validating_stream_routes_each_record_to_one_sink_exactly_once(
    spark, deliver, folder
):
    job = ValidatingStream(spark, f"{folder}/store", f"{folder}/quarantine")
    deliver(job, *[make_fact(spend=1.0)] * 3, make_fact(spend=None))
    assert_same_rows(job.health(), [("vendor_a", "2025-03-05", 3, 1, 0, False)])
    deliver(job, make_fact(time=None, spend=1.0))
    assert_same_rows(job.health(), [("vendor_a", "2025-03-05", 3, 2, 1, True)])


def test_vendor_totals_count_distinct_campaigns_across_batches(spark, deliver, folder):
    job = VendorTotals(spark, folder)
    deliver(job, make_fact("a", spend=0.1), make_fact("b", clicks=None, spend=5.0))
    assert_same_rows(job.read(), [("vendor_a", 0.1, 1, 1)])
    deliver(job, make_fact("a", spend=0.2), make_fact(None))
    assert_same_rows(job.read(), [("vendor_a", 0.3, 3, 1)])


def test_record_is_late_only_if_delay_exceeds_48_hours(spark, deliver, folder):
    job = HourlyPlatformTotals(spark, folder)
    deliver(job, make_fact(spend=2.0, received_at=datetime(2025, 3, 3, 10, 0, 0, 1)))
    deliver(job, make_fact(spend=1.0, received_at=datetime(2025, 3, 3, 10)))
    assert_same_rows(job.read(), [(None, "2025-03-01 10:00:00", 1, 1, 1.0, 1, 2.0)])


def test_late_record_merges_two_flights(spark, deliver, folder):
    job = CampaignFlights(spark, folder)
    start_ts, middle_ts, end_ts = (f"2025-03-{day:02} 10:00:00" for day in (8, 9, 10))
    isolated_ts = "2025-03-11 10:00:01"
    deliver(
        job,
        make_fact(time=start_ts),
        make_fact(time=end_ts),
        make_fact(time=end_ts),
        make_fact(time=isolated_ts),
    )
    assert job.read().count() == 3
    deliver(job, make_fact(time=middle_ts))
    assert_same_rows(
        job.read(), [("c1", start_ts, end_ts, 4), ("c1", isolated_ts, isolated_ts, 1)]
    )


def test_flights_move_between_month_partitions_without_rewriting_others(
    spark, deliver, tmp_path
):
    job = CampaignFlights(spark, str(tmp_path / "flights"))
    january_ts = "2025-01-10 00:00:00"
    march_ts = "2025-03-31 23:00:00"
    april_ts = "2025-04-01 01:00:00"
    deliver(job, make_fact(time=january_ts), make_fact(time=march_ts))
    january_files = set(tmp_path.glob("flights/end_month=2025-01/*"))
    deliver(job, make_fact(time=None), make_fact(None))
    deliver(job, make_fact(time=april_ts), make_fact(time="1970-01-01 00:00:00"))
    expected = [
        (january_ts, january_ts, 1),
        (march_ts, april_ts, 2),
        ("1970-01-01 00:00:00",) * 2 + (1,),
    ]
    assert_same_rows(job.read().drop("id"), expected)
    assert (
        january_files
        and set(tmp_path.glob("flights/end_month=2025-01/*")) == january_files
    )


def test_single_batch_extends_flights_in_many_month_partitions(spark, deliver, folder):
    job = CampaignFlights(spark, folder)
    years = range(1950, 2000)
    deliver(job, *(make_fact(time=f"{year}-02-01 00:00:00") for year in years))
    deliver(job, *(make_fact(time=f"{year}-01-31 00:00:00") for year in years))
    assert [flight.records for flight in job.read().collect()] == [2] * len(years)


def test_correction_retracts_previous_values(spark, deliver, folder):
    job = RestatedDailyTotals(spark, f"{folder}/records", f"{folder}/totals")
    deliver(
        job,
        make_fact("a", clicks=9, spend=9.0),
        make_fact("b", spend=1.0),
        make_fact(time=None, spend=4.0),
    )
    assert job.read().count() == 2
    corrections = [
        make_fact("a", clicks=2, spend=0.5),
        make_fact(time=None, clicks=None, spend=4.0),
    ]
    deliver(job, *({**row, "received_at": LATE} for row in corrections))
    assert_same_rows(job.read(), [("vendor_a", "2025-03-01", 2, 3, 0, 1.5)])


def test_stream_with_processing_time_trigger_keeps_running(spark, tmp_path, folder):
    input_dir = str(tmp_path / "inbox")
    job = VendorTotals(spark, folder)
    batch_df = records(spark, make_fact())
    batch_df.write.parquet(input_dir)
    stream_df = spark.readStream.schema(batch_df.schema).parquet(input_dir)
    query = job.start(
        stream_df, StreamRunner(str(tmp_path / "progress"), "100 milliseconds")
    )
    try:
        query.processAllAvailable()
        batch_df.write.mode("append").parquet(input_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().first().total_clicks == 2


def test_infinite_and_huge_amounts_are_retracted_without_precision_loss(spark, folder):
    job = RestatedDailyTotals(spark, f"{folder}/records", f"{folder}/totals")
    spend_by_id = {"a": math.inf, "b": 1e300, "c": 0.1}
    job.restate(
        records(
            spark,
            *(
                make_fact(campaign_id, spend=spend)
                for campaign_id, spend in spend_by_id.items()
            ),
        )
    )
    assert job.read().first().total_spend == math.inf
    job.restate(
        records(
            spark,
            *(
                make_fact(campaign_id, spend=0.1, received_at=LATE)
                for campaign_id in "ab"
            ),
        )
    )
    assert job.read().first().total_spend == 0.3


@pytest.mark.parametrize(
    ("report", "publish", "rows"),
    [
        (VendorTotals, "_add_batch", [400, 1]),
        (HourlyPlatformTotals, "_merge", [200, 1]),
    ],
)
def test_small_batch_emits_only_updated_rows(
    spark, deliver, folder, monkeypatch, report, publish, rows
):
    emitted_counts = {}
    monkeypatch.setattr(
        report,
        publish,
        lambda _, df, batch_id: emitted_counts.update({batch_id: df.count()}),
    )
    history = [make_fact(str(i), platform=str(i)) for i in range(200)]
    deliver(report(spark, folder), *history)
    deliver(report(spark, folder), history[0])
    assert list(emitted_counts.values()) == rows


def test_small_batch_avoids_shuffling_history_and_replay_leaves_files_unchanged(
    spark, tmp_path, monkeypatch
):
    store = UpsertStream(spark, str(tmp_path)).store
    history_df = records(spark, *(make_fact(str(i)) for i in range(200)))
    merge.merge_latest(history_df, store)
    files_before = set(tmp_path.glob("date_str=*/*"))
    merge.merge_latest(history_df, store)
    assert set(tmp_path.glob("date_str=*/*")) == files_before

    # Disable materialization so that the lookup appears in the final plan.
    monkeypatch.setattr(merge, "materialize", lambda df: df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            merge.find_keys_to_upsert(records(spark, make_fact("1", clicks=5)), store)
        )
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
