"""Tests for loading, merging and compacting a store, including crash recovery."""

import math
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime
from itertools import islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from adtally import PartitionedStore
from adtally.analytics.reports import totals_by_campaign
from adtally.jobs.backlog import BATCHED_FACT_SCHEMA, Backlog
from adtally.jobs.compact import compact
from adtally.jobs.load import load_records, load_with_backup
from adtally.jobs.merge import import_facts, insert_new, upsert
from adtally.jobs.quarantine import (
    REPAIRABLE_SCHEMA,
    QUARANTINE_SCHEMA,
    RELEASED_SCHEMA,
    release_quarantine,
    validate_and_quarantine,
)
from adtally.jobs.refresh import IncrementalCampaignReport
from adtally.jobs.retention import ColdStorage
from adtally.sources.filesystem import FileSystem
from tests.building import LOAD_TIMESTAMP, make_fact, facts, records, table
from tests.comparing import assert_same_rows, collect_rows

DAY_1, DAY_2, DAY_3 = (f"2025-03-0{day} 10:00:00" for day in (1, 2, 3))


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = PartitionedStore(spark, str(tmp_path / "the store"))
    rows = [
        make_fact("a", DAY_1),
        make_fact("a", DAY_1),
        make_fact("b", DAY_1),
        make_fact("a", DAY_2),
    ]
    seeded_store.append(facts(spark, *rows, make_fact(None, None)))
    return seeded_store


def get_partition_file_mtimes(store, day):
    paths = Path(store.path, f"date_str={day[:10]}").glob("*.parquet")
    return {path: path.stat().st_mtime_ns for path in paths}


def read_store_rows(store):
    return collect_rows(store.read().select("id", "event_timestamp", "clicks"))


def inject_partition_swap_crash(patch, day):
    """Inject a crash after the day's partition is moved aside but before it is replaced."""
    original_rename = FileSystem.rename

    def rename_and_crash(fs, path, new_path):
        original_rename(fs, path, new_path)
        if new_path.endswith(f"/replaced/date_str={day[:10]}"):
            raise SimulatedCrash

    patch.setattr(FileSystem, "rename", rename_and_crash)


def run_with_crashes(monkeypatch, job, renames_per_run=1):
    """Retry a job until it completes, injecting a crash after every `renames_per_run` renames."""
    original_rename = FileSystem.rename
    renamed_paths = []

    def rename_and_crash(fs, path, new_path):
        original_rename(fs, path, new_path)
        renamed_paths.append(path)
        if len(renamed_paths) % renames_per_run == 0:
            raise SimulatedCrash

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "rename", rename_and_crash)
        for crash_count in range(50):
            with suppress(SimulatedCrash):
                job()
                assert crash_count > 0
                return
    pytest.fail("The job made no progress")


def corrupt_partition(store, day):
    for path in get_partition_file_mtimes(store, day):
        # Corrupt the file to verify that the partition is never read.
        path.write_bytes(b"not parquet")


def test_partition_column_stays_string_without_invalid_date_partition(spark, tmp_path):
    store = PartitionedStore(spark, str(tmp_path / "store"))
    assert store.read().collect() == []
    store.append(facts(spark, make_fact()))
    assert store.read().first().date_str == "2025-03-01"


def test_read_range_scans_only_partitions_in_range(store):
    result_df = store.read_range(date(2025, 3, 2), date.max)
    assert [row.date_str for row in result_df.collect()] == ["2025-03-02"]
    assert all("date_str=2025-03-02" in path for path in result_df.inputFiles())
    assert store.read_range(date(2020, 1, 1), date(2020, 1, 2)).collect() == []


def test_reload_overwrites_only_affected_partitions_and_is_idempotent(spark, store):
    mtimes_before = get_partition_file_mtimes(store, DAY_2)
    for _ in range(2):
        load_records(records(spark, make_fact("c", DAY_1, vendor="vendor_b")), store)
        assert_same_rows(
            read_store_rows(store), [("c", DAY_1, 1), ("a", DAY_2, 1), (None, None, 1)]
        )
    assert get_partition_file_mtimes(store, DAY_2) == mtimes_before


@pytest.mark.parametrize("job", [load_records, upsert, insert_new])
def test_empty_batch_is_noop(spark, store, job):
    rows_before = read_store_rows(store)
    job(records(spark), store)
    assert_same_rows(read_store_rows(store), rows_before)


def test_upsert_recovers_from_crash_without_data_loss(spark, store, monkeypatch):
    mtimes_before = get_partition_file_mtimes(store, DAY_2)
    batch_df = records(
        spark,
        make_fact("a", DAY_1, clicks=9),
        make_fact("a", DAY_1, clicks=None, received_at=datetime(2025, 4, 1)),
        make_fact(None, None, clicks=5),
        make_fact("c", DAY_3),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_partition_swap_crash(patch, DAY_1)
        upsert(batch_df, store)
    merged_rows = [
        ("a", DAY_1, None),
        ("b", DAY_1, 1),
        ("a", DAY_2, 1),
        ("c", DAY_3, 1),
    ]
    for _ in range(2):
        upsert(batch_df, store)
        assert_same_rows(read_store_rows(store), [*merged_rows, (None, None, 5)])
    assert get_partition_file_mtimes(store, DAY_2) == mtimes_before


def test_interrupted_rewrite_blocks_reads_and_preserves_later_load(
    spark, store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_partition_swap_crash(patch, DAY_1)
        upsert(records(spark, make_fact("a", DAY_1, clicks=9)), store)
    with pytest.raises(RuntimeError, match="may lack rows"):
        store.read()
    load_records(records(spark, make_fact("later", DAY_1)), store)
    store.finish_changes()
    assert [row.id for row in store.read_days(["2025-03-01"]).collect()] == ["later"]


def test_upsert_replaces_null_timestamp_facts_in_dated_partitions(spark, store):
    import_facts(facts(spark, make_fact("m", None, date_str="2025-03-03")), store)
    corrupt_partition(store, DAY_2)
    upsert(records(spark, make_fact("m", None, clicks=7)), store)
    result_df = store.read_days(["2025-03-03", "invalid_date"]).filter("id = 'm'")
    assert_same_rows(result_df.select("clicks", "date_str"), [(7, "invalid_date")])


def test_upsert_writes_each_row_once_and_appends_to_insert_only_partitions(
    spark, store
):
    mtimes_before = get_partition_file_mtimes(store, DAY_2)
    count_before = len(read_store_rows(store))
    upsert(
        records(spark, make_fact("a", DAY_1, clicks=9), make_fact("new", DAY_2)), store
    )
    assert mtimes_before.items() < get_partition_file_mtimes(store, DAY_2).items()
    count_on_disk = sum(
        pq.read_metadata(path).num_rows for path in Path(store.path).rglob("*.parquet")
    )
    assert count_on_disk == count_before + 3


def test_insert_new_skips_existing_keys(spark, store):
    rows_before = read_store_rows(store)
    insert_new(
        records(
            spark,
            make_fact("a", DAY_1, clicks=9),
            make_fact(None, None),
            make_fact("", None),
        ),
        store,
    )
    assert_same_rows(read_store_rows(store), [*rows_before, ("", None, 1)])


def test_append_does_not_commit_orphaned_files_from_killed_append(spark, store):
    rows_before = read_store_rows(store)
    orphaned_dir = Path(
        store.path, "_temporary/0/task_1_0001_m_000000/date_str=2025-03-02"
    )
    orphaned_dir.mkdir(parents=True)
    [committed_file] = get_partition_file_mtimes(store, DAY_2)
    (orphaned_dir / "part-killed.parquet").write_bytes(committed_file.read_bytes())
    insert_new(records(spark, make_fact("c", DAY_2)), store)
    assert_same_rows(read_store_rows(store), [*rows_before, ("c", DAY_2, 1)])


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return a store with 3 partitions: 57 rows in 9 files, an oversized file, a compact file."""
    path = str(tmp_path / "store")
    small_file_rows = [make_fact(clicks=i // 2, spend=math.nan) for i in range(57)]
    PartitionedStore(spark, path, rows_per_file=7).append(
        facts(spark, *small_file_rows)
    )
    PartitionedStore(spark, path).append(
        facts(spark, *[make_fact(time=None)] * 21, make_fact(time=DAY_2))
    )
    return PartitionedStore(spark, path, rows_per_file=20)


def get_file_row_counts(store):
    paths = Path(store.path).glob("date_str=*/*.parquet")
    return sorted(
        (path.parent.name[9:], pq.read_metadata(path).num_rows) for path in paths
    )


COMPACTED_ROW_COUNTS = [
    *(("2025-03-01", 17), ("2025-03-01", 20), ("2025-03-01", 20), ("2025-03-02", 1)),
    *(("invalid_date", 1), ("invalid_date", 20)),
]


def test_compaction_minimizes_file_count_and_preserves_rows(fragmented):
    rows_before = collect_rows(fragmented.read())
    mtimes_before = get_partition_file_mtimes(fragmented, DAY_2)
    compact(fragmented)
    assert get_file_row_counts(fragmented) == COMPACTED_ROW_COUNTS
    assert_same_rows(fragmented.read(), rows_before)
    assert get_partition_file_mtimes(fragmented, DAY_2) == mtimes_before


def test_compaction_recovers_from_crash_without_data_loss(fragmented, monkeypatch):
    rows_before = collect_rows(fragmented.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_partition_swap_crash(patch, DAY_1)
        compact(fragmented)
    compact(fragmented)
    assert get_file_row_counts(fragmented) == COMPACTED_ROW_COUNTS
    assert_same_rows(fragmented.read(), rows_before)


def test_compaction_keeps_original_files_on_row_count_mismatch(fragmented, monkeypatch):
    counts_before = get_file_row_counts(fragmented)
    original_staged_rows = PartitionedStore._staged_rows
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="number of rows"
    ):
        patch.setattr(
            PartitionedStore,
            "_staged_rows",
            lambda *args: original_staged_rows(*args).limit(3),
        )
        compact(fragmented)
    fragmented.finish_changes()
    assert get_file_row_counts(fragmented) == counts_before


@pytest.mark.parametrize("steps_per_run", [[1], [2], [3, 1], [5]])
def test_backlog_resumes_with_same_result_after_interruption(
    spark, tmp_path, steps_per_run
):
    source_df = records(
        spark,
        make_fact("march", DAY_1),
        make_fact("march", DAY_2),
        make_fact("april", DAY_2, received_at=datetime(2025, 4, 1)),
        make_fact(
            "april", None, received_at=datetime(2025, 4, 30, 23, 59, 59, 999_999)
        ),
        make_fact("may", None, received_at=datetime(2025, 5, 1)),
    )
    store = PartitionedStore(spark, str(tmp_path / "store"), BATCHED_FACT_SCHEMA)
    backlog = Backlog(source_df, store, str(tmp_path / "ledger"))
    for step_count in steps_per_run:
        list(islice(backlog.steps(), step_count))
    pending_months = sorted(
        {"2025-03", "2025-04", "2025-05"} - set(backlog.finished_months())
    )
    assert [
        month for month, step in backlog.steps() if step == "written"
    ] == pending_months
    assert_same_rows(
        store.read().select("id", "event_timestamp", "batch_month"),
        [
            ("march", DAY_1, "2025-03"),
            ("april", DAY_2, "2025-04"),
            ("may", None, "2025-05"),
        ],
    )


def test_incremental_refresh_skips_stored_facts_and_is_idempotent(
    spark, store, tmp_path
):
    store.append(
        facts(
            spark,
            make_fact("a", DAY_1, spend=math.inf),
            make_fact("a", DAY_3, spend=0.25),
        )
    )
    report = IncrementalCampaignReport(
        store, str(tmp_path / "state"), str(tmp_path / "csv")
    )
    report.initialize()
    batch_df = records(
        spark, make_fact("b", DAY_1, clicks=None), make_fact("a", DAY_2, spend=1.5)
    )
    report.reload(batch_df, LOAD_TIMESTAMP)
    expected = collect_rows(totals_by_campaign(store.read()))
    assert_same_rows(expected, [("a", None, 1.75, 2, 2), (None, None, 0.0, 1, 1)])

    corrupt_partition(store, DAY_3)
    corrupt_partition(replace(store, path=str(tmp_path / "state" / "days")), DAY_3)
    assert_same_rows(report.publish(), expected)
    report.reload(batch_df, LOAD_TIMESTAMP)
    assert_same_rows(report.publish(), expected)


def test_validation_routes_each_record_to_either_store_or_quarantine(
    spark, store, tmp_path
):
    quarantine = PartitionedStore(
        spark, str(tmp_path / "quarantine"), QUARANTINE_SCHEMA
    )
    valid_row = make_fact("good", spend=0.0)
    invalid_row = make_fact(" ", None, impressions=-1, spend=-math.inf)
    validate_and_quarantine(
        records(spark, valid_row, valid_row, invalid_row), store, quarantine
    )
    assert store.read().filter("id = 'good'").count() == 2
    assert [row.failed_rules for row in quarantine.read().collect()] == [
        "missing_id,invalid_date,bad_spend,negative_metric,clicks_over_impressions"
    ]


def test_corrected_batch_clears_quarantine_partition(spark, store, tmp_path):
    quarantine = PartitionedStore(
        spark, str(tmp_path / "quarantine"), QUARANTINE_SCHEMA
    )
    for spend, expected_counts in ((None, [0, 1]), (1.0, [1, 0]), (1.0, [1, 0])):
        validate_and_quarantine(
            records(spark, make_fact(spend=spend)), store, quarantine
        )
        assert [
            sink.read_days(["2025-03-01"]).count() for sink in (store, quarantine)
        ] == expected_counts


def test_validation_raises_when_records_are_not_written(
    spark, store, tmp_path, monkeypatch
):
    quarantine = PartitionedStore(
        spark, str(tmp_path / "quarantine"), QUARANTINE_SCHEMA
    )
    monkeypatch.setattr(PartitionedStore, "replace_partitions", lambda *_: None)
    with pytest.raises(RuntimeError, match="1 records came in"):
        validate_and_quarantine(records(spark, make_fact()), store, quarantine)


def test_backlog_reads_source_once(spark, tmp_path):
    rows = [
        make_fact(str(month), received_at=datetime(2025, month, 1))
        for month in (3, 4, 5)
    ]
    records(spark, *rows).write.parquet(str(tmp_path / "deliveries"))
    store = PartitionedStore(spark, str(tmp_path / "store"), BATCHED_FACT_SCHEMA)
    source_df = spark.read.parquet(str(tmp_path / "deliveries"))
    steps = Backlog(source_df, store, str(tmp_path / "ledger")).steps()
    next(steps)
    for path in tmp_path.glob("deliveries/*.parquet"):
        # Corrupt the file to verify that later batches do not re-read the source.
        path.write_bytes(b"not parquet")
    assert len(list(steps)) == 5
    assert store.read().first().id == "5"


def test_undo_restores_partitions_despite_crashes(spark, store, monkeypatch):
    rows_before = collect_rows(store.read())
    mtimes_before = get_partition_file_mtimes(store, DAY_2)
    batch_df = records(
        spark, make_fact("x", DAY_1), make_fact("x", DAY_3), make_fact("x", None)
    )
    run_with_crashes(monkeypatch, lambda: load_with_backup(batch_df, store, "bad"))
    assert_same_rows(store.read().select("id"), [("x",)] * 3 + [("a",)])
    run_with_crashes(monkeypatch, lambda: store.undo("bad"))
    assert store.undo("bad") == ["2025-03-01", "2025-03-03", "invalid_date"]
    assert_same_rows(store.read(), rows_before)
    assert (
        "2025-03-03" not in store.days()
        and get_partition_file_mtimes(store, DAY_2) == mtimes_before
    )


def test_undo_is_noop_for_empty_load_and_raises_for_unknown_load(spark, store):
    rows_before = collect_rows(store.read())
    load_with_backup(records(spark), store, "empty")
    assert store.undo("empty") == []
    assert_same_rows(store.read(), rows_before)
    with pytest.raises(FileNotFoundError):
        store.undo("unknown")


def test_expired_facts_are_archived_exactly_once_despite_crashes(
    spark, store, tmp_path, monkeypatch
):
    cold_storage = ColdStorage(store, str(tmp_path / "cold"))
    mtimes_before = get_partition_file_mtimes(store, DAY_2)
    run_with_crashes(monkeypatch, lambda: cold_storage.expire(date(2025, 3, 2)))
    store.append(
        facts(
            spark, make_fact("a", DAY_1, spend=2.5), make_fact("a", DAY_1, clicks=None)
        )
    )
    for _ in range(2):
        cold_storage.expire(date(2025, 3, 2))
    assert (
        store.days() == ["2025-03-02", "invalid_date"]
        and get_partition_file_mtimes(store, DAY_2) == mtimes_before
    )
    assert cold_storage.facts.read().count() == 5
    corrupt_partition(cold_storage.facts, DAY_1)
    assert_same_rows(
        cold_storage.report().select("archived", "month", "id", "rows", "total_spend"),
        [
            (True, "2025-03", "a", 3, 2.5),
            (True, "2025-03", "b", 1, 0.0),
            (False, "2025-03", "a", 1, 0.0),
            (False, "invalid_date", None, 1, 0.0),
        ],
    )


def test_expire_keeps_partitions_if_copy_is_incomplete(store, tmp_path, monkeypatch):
    cold_storage = ColdStorage(store, str(tmp_path / "cold"))
    original_staged_rows = PartitionedStore._staged_rows
    monkeypatch.setattr(
        PartitionedStore,
        "_staged_rows",
        lambda *args: original_staged_rows(*args).limit(1),
    )
    with pytest.raises(RuntimeError, match="not all copied"):
        cold_storage.expire(date.max)
    assert (
        cold_storage.report().filter("archived").isEmpty()
        and len(read_store_rows(store)) == 5
    )


def test_repaired_records_are_released_exactly_once_despite_crashes(
    spark, tmp_path, monkeypatch
):
    store = PartitionedStore(spark, str(tmp_path / "store"))
    quarantine = PartitionedStore(
        spark, str(tmp_path / "quarantine"), REPAIRABLE_SCHEMA
    )
    batch_df = records(
        spark,
        make_fact("sound", spend=1.0, status="lvie"),
        *[make_fact("no spend", spend=math.nan, status="lvie")] * 2,
        make_fact("odd time", None, spend=2.0),
        make_fact("no time", None, spend=3.0),
        make_fact("no clicks", clicks=None, status="lvie"),
    ).withColumn(
        "raw_time", when(col("id") == "odd time", " 2025-03-01T23:59:59.9-01:00")
    )
    validate_and_quarantine(batch_df, store, quarantine)
    store = replace(store, schema=RELEASED_SCHEMA)
    rule = {
        "rule_id": 1,
        "column_name": "status",
        "bad_value": "lvie",
        "new_value": "live",
    }
    rules_df = table(spark, "repair_rules", rule)
    run_with_crashes(
        monkeypatch, lambda: release_quarantine(store, quarantine, rules_df)
    )
    columns = ["id", "status", "spend", "event_timestamp", "failed_rules"]
    assert_same_rows(
        store.read().select(*columns),
        [
            ("sound", "lvie", 1.0, DAY_1, None),
            *[("no spend", "live", 0.0, DAY_1, "bad_spend")] * 2,
            ("odd time", None, 2.0, "2025-03-02 00:59:59", "invalid_date"),
            ("no time", None, 3.0, "2025-03-05 00:00:00", "invalid_date"),
        ],
    )
    assert store.days() == ["2025-03-01", "2025-03-02", "2025-03-05"]
    expected_quarantined = [
        ("no clicks", "lvie", None, DAY_1, "missing_clicks,bad_spend")
    ]
    assert_same_rows(quarantine.read().select(*columns), expected_quarantined)
