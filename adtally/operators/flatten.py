"""Flatten nested DataFrames into top-level columns using only their schema."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer
from pyspark.sql.types import ArrayType, DataType, StructType

from adtally.functions.text import quote_identifier

FieldPath = tuple[str, ...]


class Leaf(NamedTuple):
    """A field in a nested schema, with its path, column expression and data type."""

    path: FieldPath
    value: Column
    data_type: DataType


def _expand_structs(
    leaf: Leaf, path_filter: Callable[[FieldPath], bool]
) -> Iterator[Leaf]:
    if not isinstance(leaf.data_type, StructType):
        yield leaf
        return
    for field in leaf.data_type:
        path = (*leaf.path, field.name)
        if path_filter(path):
            yield from _expand_structs(
                Leaf(path, leaf.value[field.name], field.dataType), path_filter
            )


def find_leaves(
    df: DataFrame,
    path_filter: Callable[[FieldPath], bool] = lambda _: True,
    *,
    open_lists: bool = True,
) -> tuple[DataFrame, list[Leaf]]:
    """Traverse the paths that match ``path_filter``, exploding arrays if ``open_lists`` is true.

    A null or empty array produces one row with null. Returns the exploded DataFrame, which
    retains all original columns, and the leaves that can be selected from it.
    """
    columns = [quote_identifier(name) for name in df.columns]
    leaves = [
        Leaf((field.name,), col(quote_identifier(field.name)), field.dataType)
        for field in df.schema
        if path_filter((field.name,))
    ]
    while True:
        leaves = [
            child for leaf in leaves for child in _expand_structs(leaf, path_filter)
        ]
        array_indices = [
            i for i, leaf in enumerate(leaves) if isinstance(leaf.data_type, ArrayType)
        ]
        if not (open_lists and array_indices):
            return df, leaves
        # Project every leaf to a column before exploding the next array. Spark's optimizer fails
        # on struct fields that are extracted only after several explodes.
        path, array_col, array_type = leaves[array_indices[0]]
        leaves[array_indices[0]] = Leaf(path, array_col, array_type.elementType)
        names = [f"__leaf_{i}" for i in range(len(leaves))]
        df = df.select(
            *columns, *(leaf.value.alias(name) for leaf, name in zip(leaves, names))
        )
        df = df.withColumn(
            names[array_indices[0]], explode_outer(names[array_indices[0]])
        )
        leaves = [leaf._replace(value=col(name)) for leaf, name in zip(leaves, names)]


def flatten(df: DataFrame, *, open_lists: bool = True) -> DataFrame:
    """Flatten structs into ``parent_child`` columns and explode arrays into rows.

    Sibling arrays produce a Cartesian product, while the fields of one element stay in the same
    row. Maps are left unchanged, as are arrays if ``open_lists`` is false.

    Raises:
        ValueError: If two paths flatten to the same column name (case-insensitive, as in Spark).
    """
    df, leaves = find_leaves(df, open_lists=open_lists)
    paths_by_name: dict[str, FieldPath] = {}
    for leaf in leaves:
        name = "_".join(leaf.path)
        existing_path = paths_by_name.setdefault(name.lower(), leaf.path)
        if existing_path != leaf.path:
            raise ValueError(
                f"Both {existing_path} and {leaf.path} flatten to the column {name!r}"
            )
    return df.select(*(leaf.value.alias("_".join(leaf.path)) for leaf in leaves))


def explode_lists(df: DataFrame) -> DataFrame:
    """Explode each top-level array column by one level, keeping its name."""
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            df = df.withColumn(field.name, explode_outer(quote_identifier(field.name)))
    return df
