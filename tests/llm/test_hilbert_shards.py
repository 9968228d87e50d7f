import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import array, col

from adtally.llm.hilbert_shards import (
    assign_shards,
    shard_bounds,
    with_curve_index,
    write_shards,
)
from tests.llm.corpora import with_conflicting_columns

COLUMNS = "doc_id long, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 10 + [None, "", *"abcdefgh"]
    base_rows = [
        (doc_id, rng.choice(sources), rng.randint(1, 999)) for doc_id in range(700)
    ]
    return [*base_rows, *[(5, "hot", 7)] * 300, (None, None, None)]


@pytest.mark.parametrize(("axes", "bits"), [("x", 4), ("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells_df = spark.createDataFrame(
        list(product(range(1 << bits), repeat=len(axes))), list(axes)
    )
    indexed_df = with_curve_index(
        cells_df.withColumn("cell", array(*axes)), list(axes), bits
    )
    ordered_rows = indexed_df.orderBy("curve_index").collect()
    assert [row.curve_index for row in ordered_rows] == list(range(len(ordered_rows)))
    for previous, current in pairwise(ordered_rows):
        assert sum(abs(a - b) for a, b in zip(previous.cell, current.cell)) == 1


def test_shards_are_balanced_contiguous_curve_ranges(spark, rows):
    documents_df = with_conflicting_columns(spark.createDataFrame(rows, COLUMNS))
    actual = (
        assign_shards(documents_df, ["source", "n_chars"], 12)
        .orderBy("shard", "slot")
        .collect()
    )
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert {(row.position, row.weight, row.row) for row in actual} == {
        ("position", "weight", "row")
    }
    shard_sizes = Counter(row.shard for row in actual)
    assert set(shard_sizes.values()) == {83, 84}
    expected_slots = [
        (shard, slot) for shard in range(12) for slot in range(shard_sizes[shard])
    ]
    assert [(row.shard, row.slot) for row in actual] == expected_slots
    assert all(
        previous.curve_index <= current.curve_index
        for previous, current in pairwise(actual)
    )


def test_shard_weights_are_balanced_within_max_row_weight(spark, rows):
    sharded_df = assign_shards(
        spark.createDataFrame(rows, COLUMNS), ["n_chars"], 7, col("n_chars")
    )
    totals = dict(sharded_df.groupBy("shard").sum("n_chars").collect())
    assert sorted(totals) == list(range(7))
    assert all(
        abs(total - sum(totals.values()) / 7) <= 1000 for total in totals.values()
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "exp(id div 64) AS y"
    )
    write_shards(assign_shards(grid_df, ["x", "y"], 16), str(tmp_path / "shards"))
    bounds_df = shard_bounds(spark.read.parquet(str(tmp_path / "shards")), ["x", "y"])
    assert bounds_df.filter("20 BETWEEN min_x AND max_x").count() == 4
    assert bounds_df.filter("exp(40) BETWEEN min_y AND max_y").count() == 4


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    documents_df = spark.createDataFrame([(1, None, None)] * count, COLUMNS)
    sharded_df = assign_shards(documents_df, ["source", "n_chars"], 40)
    assert [row.slot for row in sharded_df.collect()] == [0] * count
