"""Data lake tables that retain every delivered field, for jobs that need more than the fact table."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    count_distinct,
    expr,
    lit,
    posexplode,
    rint,
    split,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from adtally.functions.json_text import as_written
from adtally.functions.times import extract_date_str, received_day, received_time
from adtally.operators.conform import union_by_name
from adtally.operators.flatten import flatten
from adtally.operators.json_values import json_values, path_keys
from adtally.scratch import materialize
from adtally.session import run_concurrently
from adtally.sources.filesystem import FileSystem
from adtally.sources.json_files import find_values
from adtally.sources.store import PartitionedStore, collect_distinct_days

_LINEAGE_TYPES = {
    "received_day": "string",
    "file_name": "string",
    "record_no": "bigint",
}
_RARE_SHARE = 0.01
_HISTORY_SCHEMA = (
    "version bigint, since_day string, path string, column string, type string"
)


def land_flattened(deliveries_df: DataFrame, table_path: str) -> PartitionedStore:
    """Fully flatten typed deliveries and overwrite their ``received_day`` partitions."""
    flat_df = flatten(deliveries_df.withColumn("received_at", received_time()))
    flat_df = flat_df.withColumn("received_day", extract_date_str("received_at"))
    table = PartitionedStore(
        flat_df.sparkSession, table_path, flat_df.schema, ("received_day",)
    )
    table.replace_partitions(flat_df)
    return table


class ColumnChange(NamedTuple):
    """A schema change that maps the JSON ``path`` to ``column`` as ``type`` from ``version`` on."""

    version: int
    since_day: str
    path: str
    column: str
    type: str


def _widen_type(left: str, right: str) -> str:
    """Return the narrowest common supertype of two column types."""
    if left == right:
        return left
    if "json" in (left, right):
        return "json"
    return "double" if {left, right} == {"bigint", "double"} else "string"


def _make_unique_name(path: str, used_names: set[str]) -> str:
    base = re.sub(r"[^a-z0-9]+", "_", "_".join(path_keys(path)).lower()).strip("_")
    base = base or ("field" if path else "whole_record")
    candidates = (base if suffix == 1 else f"{base}_{suffix}" for suffix in count(1))
    return next(name for name in candidates if name not in used_names)


def _columns_at_version(
    history: list[ColumnChange], version: int
) -> dict[str, ColumnChange]:
    """Return the columns of a schema version, keyed by JSON path."""
    return {change.path: change for change in history if change.version <= version}


def _latest_version(history: list[ColumnChange]) -> int:
    return max((change.version for change in history), default=0)


def _plan_schema_changes(
    history: list[ColumnChange], observations: list[tuple]
) -> list[ColumnChange]:
    """Plan the schema changes needed to store each observed ``(day, path, type)``.

    New columns are added to the current version. Each day that widens a column starts a new one.
    """
    version = _latest_version(history)
    last_widened_day = None
    columns = _columns_at_version(history, version)
    changes: dict[tuple[int, str], ColumnChange] = {}
    for day, path, observed_type in sorted(observations):
        if path not in columns:
            used_names = {
                *_LINEAGE_TYPES,
                *(column.column for column in columns.values()),
            }
            change = ColumnChange(
                version, day, path, _make_unique_name(path, used_names), observed_type
            )
        elif (
            widened_type := _widen_type(columns[path].type, observed_type)
        ) == columns[path].type:
            continue
        elif columns[path].since_day == day and columns[path] not in history:
            change = columns[path]._replace(type=widened_type)
        else:
            version = version + (day != last_widened_day)
            last_widened_day = day
            change = ColumnChange(
                version, day, path, columns[path].column, widened_type
            )
        columns[path] = changes[change.version, path] = change
    return sorted(changes.values())


def _split_by_version(
    records_df: DataFrame, current_version: int, changes: list[ColumnChange]
) -> dict[int, DataFrame]:
    """Split records by the schema version in effect on their ``received_day``."""
    start_days = {current_version: ""}
    for change in changes:
        start_days.setdefault(change.version, change.since_day)
    candidates = (
        when(col("received_day") >= day, version) for version, day in start_days.items()
    )
    effective_version = array_max(array(*candidates))
    return {
        version: records_df.filter(effective_version == version)
        for version in start_days
    }


def _stored_type(column_type: str) -> str:
    return "string" if column_type == "json" else column_type


def _cast_to_type(text: Column, column_type: str) -> Column:
    # Cast via double because an integer may be written in decimal or scientific notation.
    value = text.try_cast("double") if column_type == "bigint" else text
    return value.try_cast(_stored_type(column_type))


def _collect_path_stats(records_df: DataFrame) -> DataFrame:
    """Return the earliest ``day`` and the count of ``values`` per ``path`` and ``type``."""
    number = col("number_value")
    in_array = col("path") != col("field")
    # Integers beyond double precision are IDs, so store them as strings to keep every digit.
    inferred_type = (
        when(in_array | (F.abs(number) >= 2**53), "string")
        .when(number == rint(number), "bigint")
        .when(col("kind") == "number", "double")
        .otherwise(col("kind"))
    )
    segments = split("path", "/")
    is_index = zip_with(
        segments, split("field", "/"), lambda segment, key: segment != key
    )
    array_path = array_join(
        F.slice(segments, 1, array_position(is_index, True) - 1), "/"
    )
    return (
        json_values(records_df.select("received_day", "record"))
        .groupBy("path", "field", inferred_type.alias("type"))
        .agg(F.min("received_day").alias("day"), F.count("*").alias("values"))
        .groupBy(
            when(in_array, array_path).otherwise(col("path")).alias("path"), "type"
        )
        .agg(F.min("day").alias("day"), F.sum("values").alias("values"))
    )


def _find_enclosing_maps(
    paths_df: DataFrame, known_maps: list[str], max_keys: int
) -> DataFrame:
    """Return the outermost enclosing ``map`` for each ``path`` nested in one.

    An object counts as a map if it is in ``known_maps`` or has over ``max_keys`` distinct keys.
    """
    members_df = (
        paths_df.select("path", posexplode(split("path", "/")).alias("depth", "key"))
        .filter("depth > 0")
        .withColumn("map", expr("substring_index(path, '/', depth)"))
    )
    maps_df = (
        members_df.groupBy("map")
        .agg(count_distinct("key").alias("keys"))
        .filter((col("keys") > max_keys) | col("map").isin(known_maps))
    )
    return (
        members_df.join(maps_df, "map").groupBy("path").agg(F.min("map").alias("map"))
    )


@dataclass(frozen=True)
class EvolvingLake:
    """A wide table of vendor JSON records with automatic schema evolution.

    Each JSON path maps to a boolean, bigint, double or string column. Arrays are stored as JSON
    strings to keep one row per record. When a field arrives with a different type, its column
    widens from bigint to double, or otherwise to string. Existing files are never rewritten:
    they stay in their schema version's directory and are cast on read.

    Attributes:
        max_keys: Objects with more distinct keys than this are treated as maps with dynamic keys.
            Each is stored whole in one JSON column, and only its frequent fields get their own.
        max_columns: If the schema would still exceed this many columns, each whole record is
            stored in a single JSON column instead of adding a column per new path.
    """

    spark: SparkSession
    path: str
    max_keys: int = 200
    max_columns: int = 2_000

    def history(self) -> list[ColumnChange]:
        """Return every column addition and type widening, oldest first."""
        if not FileSystem(self.spark).exists(f"{self.path}/columns"):
            return []
        rows = (
            self.spark.read.schema(_HISTORY_SCHEMA)
            .parquet(f"{self.path}/columns")
            .collect()
        )
        return sorted(ColumnChange(*row) for row in rows)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given ``received_day`` partitions (all by default) using the latest schema."""
        history = self.history()
        stores = [
            self._version(history, n) for n in range(_latest_version(history) + 1)
        ]
        version_dfs = (
            store.read() if days is None else store.read_days(days) for store in stores
        )
        return union_by_name(df.to(stores[-1].schema) for df in version_dfs)

    def append(self, records_df: DataFrame) -> None:
        """Append the output of ``json_records``, which may span several received days.

        Records already in the lake are skipped, so appends are idempotent.
        """
        records_df = self._unseen(records_df)
        history = self.history()
        changes = _plan_schema_changes(
            history, self._column_sightings(records_df, history)
        )
        if changes:
            # Write the schema first: a failure may leave columns without data, never the reverse.
            changes_df = self.spark.createDataFrame(changes, _HISTORY_SCHEMA).hint(
                "rebalance"
            )
            changes_df.write.mode("append").parquet(f"{self.path}/columns")
        writes = (
            partial(self._write, df, history + changes, version)
            for version, df in _split_by_version(
                records_df, _latest_version(history), changes
            ).items()
        )
        run_concurrently(self.spark, *writes)

    def _unseen(self, records_df: DataFrame) -> DataFrame:
        dated_df = records_df.withColumn("received_day", received_day())
        incoming_df = materialize(dated_df.select(*_LINEAGE_TYPES, "record"))
        return incoming_df.join(
            self.read(collect_distinct_days(incoming_df, "received_day")),
            [*_LINEAGE_TYPES],
            "anti",
        )

    def _column_sightings(
        self, records_df: DataFrame, history: list[ColumnChange]
    ) -> list[tuple]:
        """Return ``(earliest day, path, type)`` tuples for at most ``max_columns + 1`` columns."""
        known_paths = sorted({change.path for change in history})
        known_maps = [
            change.path for change in history if change.type == "json" and change.path
        ]
        is_new = ~col("path").isin(known_paths)

        def collapse_new_paths(df: DataFrame, target_path: Column) -> DataFrame:
            should_collapse = is_new & target_path.isNotNull()
            return df.groupBy(
                when(should_collapse, target_path).otherwise(col("path")).alias("path"),
                when(should_collapse, "json").otherwise(col("type")).alias("type"),
            ).agg(F.min("day").alias("day"))

        stats_df = materialize(_collect_path_stats(records_df))
        maps_df = _find_enclosing_maps(stats_df, known_maps, self.max_keys)
        stats_df = materialize(stats_df.join(maps_df, "path", "left"))
        is_rare = col("values") <= max(1, records_df.count() * _RARE_SHARE)
        for target_path in (when(is_rare, col("map")), col("map"), lit("")):
            columns_df = collapse_new_paths(stats_df, target_path)
            num_new_columns = (
                columns_df.filter(is_new).select("path").distinct().count()
            )
            if len(known_paths) + num_new_columns <= self.max_columns:
                break
        return [
            tuple(row) for row in columns_df.select("day", "path", "type").collect()
        ]

    def _version(self, history: list[ColumnChange], version: int) -> PartitionedStore:
        columns = _columns_at_version(history, version).values()
        types = {column.column: _stored_type(column.type) for column in columns}
        fields = (
            f"`{name}` {dtype}" for name, dtype in {**_LINEAGE_TYPES, **types}.items()
        )
        schema = StructType.fromDDL(", ".join(fields))
        return PartitionedStore(
            self.spark, f"{self.path}/v{version}", schema, ("received_day",)
        )

    def _write(
        self, records_df: DataFrame, history: list[ColumnChange], version: int
    ) -> None:
        columns = {
            tuple(path_keys(path)): c
            for path, c in _columns_at_version(history, version).items()
        }
        extracted_df, value_cols = find_values(records_df, columns)
        typed_cols = (
            _cast_to_type(as_written(value_cols[keys]), column.type).alias(
                column.column
            )
            for keys, column in columns.items()
        )
        self._version(history, version).append(
            extracted_df.select(*_LINEAGE_TYPES, *typed_cols)
        )
