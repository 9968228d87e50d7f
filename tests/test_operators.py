"""Tests for the generic operators, using small DataFrames with known results."""

import math
import random
from collections import Counter
from datetime import date, datetime
from itertools import accumulate, pairwise, product

import pytest
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from adtally import CAMPAIGN_FEED, NETWORK_FEED, Feed, conform, deduplicate, flatten
from adtally.operators.components import connected_components
from adtally.operators.ordering import with_cumulative_share, with_position
from adtally.operators.quantiles import exact_percentiles
from adtally.operators.sampling import stratified_sample
from adtally.session import session_settings
from tests.building import make_fact, records
from tests.comparing import assert_same_rows, collect_rows

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def random_type(rng, depth):
    kind = rng.choice(["number", "struct", "list", "list"]) if depth else "number"
    if kind == "struct":
        return StructType(
            [StructField(name, random_type(rng, depth - 1)) for name in "xyz"]
        )
    return ArrayType(random_type(rng, depth - 1)) if kind == "list" else LongType()


def random_value(rng, data_type):
    if rng.random() < 0.15:
        return None
    if isinstance(data_type, StructType):
        return tuple(random_value(rng, field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return [
            random_value(rng, data_type.elementType) for _ in range(rng.randrange(3))
        ]
    return rng.randrange(5)


def flatten_value(value, data_type):
    if isinstance(data_type, StructType):
        values = value or [None] * len(data_type)
        field_rows = (
            flatten_value(child, field.dataType)
            for child, field in zip(values, data_type)
        )
        return [sum(combination, ()) for combination in product(*field_rows)]
    if isinstance(data_type, ArrayType):
        return [
            row
            for item in value or [None]
            for row in flatten_value(item, data_type.elementType)
        ]
    return [(value,)]


@pytest.mark.parametrize("seed", range(8))
def test_flatten_handles_arbitrary_nesting(spark, seed):
    rng = random.Random(seed)
    schema = StructType([StructField(name, random_type(rng, 4)) for name in "abc"])
    rows = [
        tuple(random_value(rng, field.dataType) for field in schema) for _ in range(20)
    ]
    expected = [flat_row for row in rows for flat_row in flatten_value(row, schema)]
    assert_same_rows(flatten(spark.createDataFrame(rows, schema)), expected)


def test_flatten_handles_special_characters_in_names_and_preserves_maps(spark):
    df = spark.sql(
        "SELECT named_struct('c.d', array(1, 2)) AS `a.b`, map('k', 1) AS `x ``y`"
    )
    flat_df = flatten(df)
    assert flat_df.columns == ["a.b_c.d", "x `y"]
    assert [tuple(row) for row in flat_df.collect()] == [(1, {"k": 1}), (2, {"k": 1})]


@pytest.mark.parametrize("other", ["a_b", "A_B"])
def test_flatten_rejects_column_name_collisions(spark, other):
    df = spark.sql(f"SELECT array(named_struct('b', 1)) AS a, 2 AS {other}")
    with pytest.raises(ValueError, match=f"flatten to the column '{other}'"):
        flatten(df)


def test_conform_skips_missing_fields_and_explodes_only_mapped_arrays(spark):
    raw_df = spark.sql(
        """SELECT 7 AS campaign_id, 'junk' AS clicks, array('x', 'y', 'z') AS tags,
                  array(named_struct('clicks', 2.9), named_struct('clicks', 4.0)) AS data,
                  TIMESTAMP_NTZ '2025-03-09 02:30:00.5' AS vendor_timestamp"""
    )
    result_df = conform(raw_df, CAMPAIGN_FEED).select(
        "id", "clicks", "spend", "event_timestamp"
    )
    assert_same_rows(
        result_df, [("7", clicks, None, "2025-03-09 02:30:00") for clicks in (2, 4)]
    )


def test_conform_accepts_date_type_columns(spark):
    raw_df = spark.createDataFrame([(date(2025, 3, 9),)], "report_date date")
    assert (
        conform(raw_df, NETWORK_FEED).first().event_timestamp == "2025-03-09 00:00:00"
    )


def test_feed_rejects_unknown_target_columns():
    with pytest.raises(ValueError, match="colour"):
        Feed("vendor_c", "csv", ".csv", {"colour": ("c",)}, ("yyyy-MM-dd",))


def test_deduplicate_keeps_same_whole_record_regardless_of_input_order(spark):
    rows = [
        make_fact(clicks=None, name="z", spend=9.0, received_at=datetime(2030, 1, 1)),
        make_fact(clicks=2, name=None, spend=8.0),
        make_fact(clicks=2, name="a", spend=math.inf),
        make_fact(clicks=2, name="a", spend=math.nan),
    ]
    for input_rows in (rows, rows[::-1] * 2):
        deduplicated_df = deduplicate(records(spark, *input_rows)).select(
            "clicks", "name", "spend"
        )
        assert_same_rows(deduplicated_df, [(2, "a", math.nan)])


def test_positions_and_cumulative_shares_are_global_across_partitions(spark):
    values = random.Random(1).sample(range(1, 10_000), 500)
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    sorted_values = sorted(values, reverse=True)
    with session_settings(spark, NO_PARTITION_COALESCING):
        numbered_df = with_position(df, [desc("value")])
        shares_df = with_cumulative_share(df, [desc("value")], col("value"))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_rows(numbered_df) == [
        (value, n) for n, value in enumerate(sorted_values, 1)
    ]
    expected_shares = [total / sum(values) for total in accumulate(sorted_values)]
    assert_same_rows(shares_df, zip(sorted_values, range(1, 501), expected_shares))


def test_exact_percentiles(spark):
    rng = random.Random(2)
    groups = {
        "one": [5],
        "twenty": list(range(20)),
        "ties": [7] * 99 + [10**12],
        None: [rng.randrange(-50_000, 50_000) for _ in range(2_000)],
    }
    counts = [
        (key, *item)
        for key, values in groups.items()
        for item in Counter(values).items()
    ]
    df = spark.createDataFrame(counts, "key string, value bigint, n bigint")
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[-(-len(values) * p // 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", "n", percentiles), expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    graphs = {
        "chain": list(pairwise(rng.sample(range(300), 300))),
        "hub": [(500, node) for node in range(1_000)],
        "random": [(rng.randrange(200), rng.randrange(200)) for _ in range(130)],
    }
    expected = []
    for scope, edges in graphs.items():
        components = {node: {node} for edge in edges for node in edge}
        for src, dst in edges:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
        expected += [
            (scope, n, min(nodes)) for n, nodes in components.items() if n != min(nodes)
        ]
    rows = [(scope, *edge) for scope, edges in graphs.items() for edge in edges]
    edges_df = spark.createDataFrame(rows, "scope string, node bigint, other bigint")
    assert_same_rows(connected_components(edges_df), expected)


def test_stratified_sample_gives_each_duplicate_row_equal_probability(spark):
    # Each of 200 strata has 30 copies of the value 0 and one each of the values 1 to 30.
    df = spark.range(200 * 60).select(
        expr("id div 60").alias("stratum"),
        expr("greatest(id % 60 - 29, 0)").alias("value"),
    )
    sample = collect_rows(stratified_sample(df, ["stratum"], 10, seed=1))
    assert Counter(row[0] for row in sample) == dict.fromkeys(range(200), 10)
    assert {row[2:] for row in sample} == {(60, 6.0)}
    assert max(Counter(row for row in sample if row[1]).values()) == 1
    zero_counts = Counter(row[0] for row in sample if row[1] == 0)
    assert 0.46 < zero_counts.total() / len(sample) < 0.54
    assert sum(2 <= count <= 8 for count in zero_counts.values()) > 190


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(1_000).select(expr("nullif(id % 3, 0)").alias("stratum"), "id")
    sample = collect_rows(stratified_sample(df, ["stratum"], 5, seed=1))
    reordered_df = df.orderBy(desc("id")).repartition(3)
    assert len(sample) == 15
    assert_same_rows(stratified_sample(reordered_df, ["stratum"], 5, seed=1), sample)
    assert set(collect_rows(stratified_sample(df, ["stratum"], 5, seed=2))) != set(
        sample
    )
