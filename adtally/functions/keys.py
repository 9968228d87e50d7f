"""Null-safe expressions for hashing and joining on keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import equal_null, isnull, lit, xxhash64


def hash_columns(columns: Sequence[str], seed: int = 0) -> Column:
    """Hash the columns to 64 bits. Unlike plain ``xxhash64``, null positions affect the hash."""
    return xxhash64(lit(seed), *columns, *(isnull(column) for column in columns))


def null_safe_join_condition(
    left_alias: str, right_alias: str, columns: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition on ``columns`` between two aliased DataFrames.

    Key hashes are compared first so that a sort-merge join sorts on a numeric key.
    """
    left_cols, right_cols = (
        [f"{alias}.{column}" for column in columns]
        for alias in (left_alias, right_alias)
    )
    hashes_match = xxhash64(*left_cols) == xxhash64(*right_cols)
    return reduce(operator.and_, map(equal_null, left_cols, right_cols), hashes_match)
