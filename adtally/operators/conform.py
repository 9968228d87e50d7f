"""Map a vendor's records to the fact schema according to its feed definition."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import (
    AtomicType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from adtally.feeds import CAMPAIGN_FEED, MAPPED_COLUMNS, NETWORK_FEED, Feed
from adtally.functions.compiling import codegen_barrier
from adtally.functions.numbers import parse_amount, parse_count
from adtally.functions.times import (
    current_load_time,
    timestamp_to_instant,
    partition_day,
    parse_instant,
    format_instant,
)
from adtally.operators.flatten import Leaf, find_leaves
from adtally.schema import FACT_SCHEMA, LOAD_TIME, METRICS, RECORD_COLUMNS

# Above this many candidates, the generated conversion code exceeds the JVM's method size limit
# for compilation.
_MOST_FUSED_CANDIDATES = 40


def _resolve_source_paths(
    records: DataFrame, feed: Feed
) -> tuple[DataFrame, dict[str, Leaf]]:
    """Resolve the feed's source paths in the records, exploding only arrays on those paths."""
    source_paths = {feed.steps(path) for path in feed.paths}
    records, leaves = find_leaves(records, feed.leads_to_source)
    return records, {
        ".".join(leaf.path): leaf
        for leaf in leaves
        if leaf.path in source_paths and isinstance(leaf.data_type, AtomicType)
    }


def _cast_to_fact_type(source: Leaf, column: str, feed: Feed) -> Column:
    """Cast a source value to the fact column's type, returning null on failure."""
    value = source.value
    source_type = source.data_type
    target_type = FACT_SCHEMA[column].dataType
    if column == "event_timestamp" and isinstance(
        source_type, (TimestampType, TimestampNTZType)
    ):
        return format_instant(timestamp_to_instant(value))
    if column in METRICS and isinstance(source_type, NumericType):
        return value if source_type == target_type else value.try_cast(target_type)

    text = value if isinstance(source_type, StringType) else value.cast("string")
    if column == "event_timestamp":
        return format_instant(parse_instant(text, feed.time_patterns))
    if column in METRICS:
        return parse_amount(text) if column == "spend" else parse_count(text)
    return text


def find_candidates(
    records: DataFrame, feed: Feed
) -> tuple[DataFrame, dict[str, dict[str, Column]]]:
    """Return each fact column's cast candidate values, keyed by source path in priority order.

    The expressions resolve against the returned DataFrame, in which arrays on mapped paths are
    exploded. Paths missing from the records are skipped.
    """
    records, leaves_by_path = _resolve_source_paths(records, feed)
    candidates = {
        column: {
            path: _cast_to_fact_type(leaves_by_path[path], column, feed)
            for path in feed.sources.get(column, ())
            if path in leaves_by_path
        }
        for column in MAPPED_COLUMNS
    }
    return records, candidates


def conform(records: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Map records to the fact columns and tag them with their vendor, without a shuffle.

    Each column takes its first non-null candidate after casting, so an invalid value falls
    back to the next candidate. The source columns in ``keep`` are passed through unchanged.
    """
    records, candidates = find_candidates(records, feed)

    def coalesce_candidates(column: str) -> Column:
        if not candidates[column]:
            return lit(None).cast(FACT_SCHEMA[column].dataType)
        return coalesce(*candidates[column].values())

    values = {column: coalesce_candidates(column) for column in MAPPED_COLUMNS}
    if sum(map(len, candidates.values())) > _MOST_FUSED_CANDIDATES:
        values["id"] = codegen_barrier(values["id"])
    # Subexpression elimination evaluates the timestamp once for both columns. It also moves it to
    # its own method, which keeps the generated code small enough for the JVM to compile.
    values |= {
        "vendor": lit(feed.vendor),
        "date_str": partition_day(values["event_timestamp"]),
    }
    return records.select(
        *(values[column].alias(column) for column in RECORD_COLUMNS), *keep
    )


def drop_unmapped_fields(
    records: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop top-level and nested fields that ``conform`` does not read."""

    def prune_schema(schema: StructType, parent_path: tuple[str, ...]) -> StructType:
        pruned = StructType()
        for field in schema:
            path = (*parent_path, field.name)
            data_type = field.dataType
            if path[0] in keep or feed.leads_to_source(path):
                is_struct = isinstance(data_type, StructType)
                pruned.add(
                    field.name,
                    prune_schema(data_type, path) if is_struct else data_type,
                )
        return pruned

    return records.to(prune_schema(records.schema, ()))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_standard_feeds(
    campaigns: DataFrame, networks: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform and union the records from vendors A and B."""
    return union_by_name(
        [conform(campaigns, CAMPAIGN_FEED, keep), conform(networks, NETWORK_FEED, keep)]
    )


def with_load_time(records: DataFrame, load_time: str | None = None) -> DataFrame:
    """Add the same load time to every record, defaulting to the current time."""
    return records.withColumn(LOAD_TIME, lit(load_time or current_load_time()))
