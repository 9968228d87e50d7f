"""Tests for the physical plan properties that let jobs scale to large, skewed input."""

import re

import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from adtally import PartitionedStore, scratch
from adtally.analytics import reports
from adtally.operators.dedup import deduplicate, without_keys
from adtally.operators.lookup import join_on, look_up
from adtally.plans import analytics, conforming, estimates
from adtally.quality.repair import repair_labels
from adtally.session import session_settings
from adtally.sources.archive import Archive
from tests.building import make_fact, facts, get_executed_plan
from tests.comparing import assert_same_rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the thresholds so that Spark treats a test-sized table as large.
SMALL_TASKS = {
    **NO_BROADCASTS,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    """Return a facts DataFrame in which a third of the rows share one key."""
    template_df = facts(spark, make_fact()).drop("id", "clicks")
    literal_columns = (
        lit(value).cast(field.dataType).alias(field.name)
        for value, field in zip(template_df.first(), template_df.schema)
    )
    return spark.range(0, 60_000, 1, 8).select(
        expr("if(id % 3 = 0, NULL, string(id % 5000))").alias("id"),
        xxhash64("id").alias("clicks"),
        *literal_columns,
    )


def test_conform_prunes_unmapped_fields(spark, awkward_archive):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(conforming.conform_nested_feed(spark, awkward_archive))
    [read_schema] = re.findall("ReadSchema: (.*)", plan)
    assert "clicks" in read_schema and not re.search(
        "interests|extra_field|received_at", read_schema
    )


def test_deduplicate_uses_partial_aggregation_and_single_shuffle(skewed):
    after_shuffle, before_shuffle = get_executed_plan(deduplicate(skewed)).split(
        "Exchange"
    )
    assert "partial_max" in before_shuffle and "Window" not in after_shuffle


def test_reports_prune_partitions_and_columns_and_push_down_filters(spark, tmp_path):
    store = PartitionedStore(spark, str(tmp_path))
    store.append(facts(spark, make_fact(), make_fact(time=None)))
    plan = get_executed_plan(reports.count_of_invalid_dates(store.read()))
    assert re.search(r"PartitionFilters: \[[^]]*invalid_date", plan)
    assert "PushedFilters: [IsNotNull(clicks)]" in plan
    assert (
        "ReadSchema: struct<id:string,vendor:string,name:string,clicks:bigint>" in plan
    )


@pytest.mark.parametrize(
    "plan", [analytics.top_campaigns_by_month, estimates.sample_facts_for_audit]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, awkward_archive, plan, monkeypatch
):
    # Disable materialization so that the ranking appears in the final plan.
    monkeypatch.setattr("adtally.operators.lookup.materialize", lambda df: df)
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(plan(spark, awkward_archive))
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: look_up(df, df.groupBy("id").count(), ["id"]),
        lambda df: join_on(df, df.groupBy("id").count(), ["id"]),
        lambda df: without_keys(df, deduplicate(df)),
    ],
    ids=["look_up", "join_on", "without_keys"],
)
def test_skewed_join_key_is_split_across_tasks(spark, skewed, join):
    with session_settings(spark, SMALL_TASKS):
        assert "skew=true" in get_executed_plan(join(skewed))


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    with session_settings(spark, SMALL_TASKS):
        PartitionedStore(spark, str(tmp_path)).append(skewed)
    assert len({path.name[:10] for path in tmp_path.glob("date_str=*/part-*")}) >= 4


def test_repair_rules_are_broadcast_only_within_size_limit(spark, awkward_archive):
    archive = Archive(spark, awkward_archive)
    with session_settings(spark, NO_BROADCASTS):
        broadcast_df = repair_labels(archive.facts(), archive.table("repair_rules"))
        shuffled_df = repair_labels(
            archive.facts(), archive.table("repair_rules"), max_broadcast_bytes=10
        )
        assert "hashpartitioning" not in get_executed_plan(broadcast_df)
        assert "Broadcast" not in get_executed_plan(shuffled_df)
        assert_same_rows(shuffled_df, broadcast_df)


def test_materialize_writes_to_shared_directory(spark):
    [path, *_] = scratch.materialize(spark.range(3)).inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in path


def test_shared_directory_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
