"""Helpers for comparing actual and expected results, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.archives import SCHEMAS


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(query: str, archive_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query in DuckDB over an archive's tables; return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(archive_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if value != value else value
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, floats, repr(row)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match, including duplicates. NaN equals NaN; doubles use a 1e-9 tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, archive_dir: str):
    expected_columns, expected_rows = run_sql(query, archive_dir)
    assert (
        df.columns == expected_columns
    ), f"got {df.columns}, expected {expected_columns}"
    assert_same_rows(df, expected_rows)
