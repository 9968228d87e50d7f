"""Test landing file jobs against a pure Python reference implementation."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from adtally.jobs.split import read_split_files, split_json_files, split_summary
from adtally.plans import loads, reports, streams
from adtally.schema import LOAD_TIME, RECORD_COLUMNS
from adtally.scratch import checkpoint
from adtally.sources.archive import Archive
from adtally.sources.csv_files import parse_csv_records
from adtally.sources.task_files import write_files
from tests import by_hand
from tests.archives import read_table, write_archive
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def files(archive):
    return read_table(archive, "landing_files")


def test_load_deduplicates_by_key_and_sets_current_load_time(spark, archive, files):
    start_time = str(datetime.now(timezone.utc))[:19]
    stored_df = loads.ingest_landing_folder(spark, archive)
    assert_same_rows(
        stored_df.drop(LOAD_TIME),
        by_hand.deduplicate_facts(by_hand.extract_facts(files)),
    )
    [(load_time,)] = stored_df.select(LOAD_TIME).distinct().collect()
    assert start_time <= load_time <= str(datetime.now(timezone.utc))


def test_reports_include_loaded_and_untouched_partitions(
    spark, archive, files, tmp_path
):
    deduplicated_facts = by_hand.deduplicate_facts(by_hand.extract_facts(files))
    loaded_facts = [dict(zip(RECORD_COLUMNS, fact)) for fact in deduplicated_facts]
    loaded_dates = {fact["date_str"] for fact in loaded_facts}
    untouched_facts = [
        fact
        for fact in read_table(archive, "fact_store")
        if fact["date_str"] not in loaded_dates
    ]
    expected_archive = write_archive(
        tmp_path, fact_store=loaded_facts + untouched_facts
    )
    reports_df = loads.run_load_and_reports(spark, archive)
    assert_matches_sql(reports_df, reports.BUILD_REPORTS_SQL, expected_archive)


def test_stream_stores_one_source_record_per_key(spark, archive, files):
    source_facts = by_hand.extract_facts(files)
    stored_facts = collect_rows(
        streams.stream_landing_ingest(spark, archive).drop(LOAD_TIME)
    )
    assert_same_rows(
        map(by_hand.key_of, stored_facts), set(map(by_hand.key_of, source_facts))
    )

    def to_comparable_set(facts):
        return {
            tuple("NaN" if value != value else value for value in fact)
            for fact in facts
        }

    assert to_comparable_set(stored_facts) <= to_comparable_set(source_facts)


def test_split_preserves_values_and_limits_records_per_file(
    spark, archive, files, tmp_path
):
    output_dir = tmp_path / "split"
    landing_dir = Archive(spark, archive).restore_landing_folder()
    split_json_files(spark, landing_dir, str(output_dir), records_per_file=25)

    def get_date_and_leaves(record):
        return by_hand.build_campaign_fact(record)[-1], frozenset(
            by_hand.iter_json_leaves(record)
        )

    written = Counter()
    for path in output_dir.glob("*/part-*"):
        contents = [
            get_date_and_leaves(json.loads(line))
            for line in path.read_bytes().splitlines()
        ]
        assert len(contents) <= 25
        assert {f"date_str={day}" for day, _ in contents} == {path.parent.name}
        written.update(contents)
    assert written == Counter(
        get_date_and_leaves(record)
        for *_, record in by_hand.iter_valid_json_records(files)
    )

    summary_df = split_summary(read_split_files(spark, str(output_dir)))
    file_counts = Counter(
        path.parent.name.partition("=")[2] for path in output_dir.glob("*/part-*")
    )
    assert_same_rows(summary_df.select("date_str", "files"), file_counts.items())


def test_csv_parser_handles_long_fields_and_wide_rows(spark):
    long_field = 'a,"b"\n' * 100_000
    content = "x,y\n" + '"' + long_field.replace('"', '""') + '"' + ",z" * 100_000
    files_df = spark.createDataFrame([(content,)], "content string")
    assert collect_rows(parse_csv_records(files_df, ["x", "y"])) == [(long_field, "z")]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../outside.json", "{}")], "file_name string, content string"
    )
    with pytest.raises(Exception, match="not a plain file name"):
        write_files(files_df, str(tmp_path / "landing"))
    assert not (tmp_path / "outside.json").exists()


def test_lineage_traces_each_fact_to_earliest_top_ranked_record(spark, archive, files):
    records_by_key = defaultdict(list)
    for file in sorted(
        files, key=lambda file: (file["received_at"], file["file_name"])
    ):
        for record_number, fact in enumerate(by_hand.extract_facts([file]), 1):
            source = (file["file_name"], record_number, str(file["received_at"])[:19])
            records_by_key[by_hand.key_of(fact)].append((fact, source))
    expected = []
    for key, records in records_by_key.items():
        fact, source = max(records, key=lambda record: by_hand.survivor_rank(record[0]))
        file_names = {name for _, (name, *_) in records}
        expected.append(
            (*key, fact[8], fact[10], *source, len(records), len(file_names))
        )
    assert_same_rows(loads.trace_facts_to_files(spark, archive), expected)
