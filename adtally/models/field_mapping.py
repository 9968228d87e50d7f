"""Suggest a target fact column for each unmapped JSON field or CSV column.

Each fact column is profiled from its mapped fields: value patterns, numeric magnitudes and
text tokens. An unmapped field is likely a renamed source for a column if its values match
that profile and it appears in records where the column is missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    struct,
    transform,
    trim,
    when,
)

from adtally.feeds import STANDARD_FEEDS, Feed
from adtally.functions.numbers import is_finite, parse_amount
from adtally.functions.text import normalize_label
from adtally.operators.conform import union_by_name
from adtally.operators.json_values import json_values
from adtally.operators.lookup import join_on
from adtally.scratch import materialize
from adtally.sources.csv_files import parse_csv_cells
from adtally.sources.json_files import json_records
from adtally.sources.landing import feed_files


def _extract_field_values(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per non-empty feed value, with the fact ``columns`` its field maps to."""
    contents = feed_files(files, feed).select("file_name", "content")
    if feed.file_format == "csv":
        values, field_by_path = parse_csv_cells(contents), {
            path: path for path in feed.paths
        }
    else:
        number_text = regexp_replace(col("number_value").cast("string"), r"\.0$", "")
        values = json_values(json_records(contents)).select(
            "file_name",
            "record_no",
            "field",
            coalesce("text_value", number_text).alias("value"),
        )
        field_by_path = {path: "/" + path.replace(".", "/") for path in feed.paths}
    mapped_columns = (
        when(
            col("field") == field,
            lit([c for c in feed.sources if path in feed.sources[c]]),
        )
        for path, field in field_by_path.items()
    )
    return values.filter(col("value") != "").withColumns(
        {"vendor": lit(feed.vendor), "columns": coalesce(*mapped_columns)}
    )


def _value_features(value_col: str) -> Column:
    """Extract a value's pattern and, with equal weight, either its magnitude or its tokens."""

    def build_feature(kind: str, content: Column, weight: Column) -> Column:
        return struct(
            concat(lit(f"{kind} "), content).alias("trait"), weight.alias("weight")
        )

    pattern = trim(value_col)
    unit_weight = lit(1.0)
    for regex, placeholder in ((r"\p{L}+", "a"), (r"\.\d{3,}", ".#"), (r"\d+", "9")):
        pattern = regexp_replace(pattern, regex, placeholder)
    number = parse_amount(value_col)
    magnitude = build_feature(
        "magnitude", floor(log2(F.abs(number) + 0.125)), unit_weight
    )
    tokens = transform(
        "words", lambda token: build_feature("word", token, 1 / size("words"))
    )
    content_features = when(is_finite(number), array(magnitude)).otherwise(tokens)
    return array_append(content_features, build_feature("shape", pattern, unit_weight))


def _feature_distribution(values: DataFrame, group_col: str) -> DataFrame:
    """Compute weighted feature frequencies per vendor and ``group_col`` (field or column)."""
    sizes = values.groupBy("vendor", group_col).agg(F.sum("count").alias("size"))
    weights = (
        values.select("vendor", group_col, "count", inline("traits"))
        .groupBy("vendor", group_col, "trait")
        .agg(F.sum(col("count") * col("weight")).alias("weight"))
    )
    return join_on(weights, sizes, ["vendor", group_col]).select(
        "vendor",
        group_col,
        "trait",
        (col("weight") / col("size")).alias(f"{group_col}_share"),
    )


def _value_similarity(values: DataFrame) -> DataFrame:
    """Score unmapped fields against fact columns, from 0 to 1, on their shared features."""
    value_counts = materialize(
        values.groupBy("vendor", "field", "columns", "value")
        .count()
        .withColumn(
            "words", regexp_extract_all(normalize_label("value"), lit(r"\p{L}+|\d+"), 0)
        )
        .select(
            "vendor",
            "field",
            "columns",
            "count",
            _value_features("value").alias("traits"),
        )
    )
    unmapped = _feature_distribution(value_counts.filter(isnull("columns")), "field")
    mapped = _feature_distribution(
        value_counts.withColumn("column", explode("columns")), "column"
    )
    # A token gets full weight if it occurs in the column at all, since a small sample of ids
    # covers little of a large vocabulary. Patterns and magnitudes are compared as distributions.
    similarity = when(col("trait").startswith("word "), col("field_share")).otherwise(
        sqrt(col("field_share") * col("column_share"))
    )
    return (
        unmapped.join(mapped, ["trait", "vendor"])
        .groupBy("vendor", "field", "column")
        .agg(F.round(F.sum(similarity) / 2, 6).alias("value_similarity"))
    )


def _count_column_cooccurrences(values: DataFrame) -> DataFrame:
    """Count records per unmapped field, in total (null column) and per co-occurring column."""
    records = values.groupBy("file_name", "record_no", "vendor").agg(
        collect_set(when(isnull("columns"), col("field"))).alias("unknown"),
        array_distinct(flatten(collect_list("columns"))).alias("filled"),
    )
    return (
        records.withColumn("field", explode("unknown"))
        .withColumn("column", explode(array_append("filled", lit(None).cast("string"))))
        .groupBy("vendor", "field", "column")
        .agg(count("*").alias("records"))
    )


def suggest_field_mapping(
    files: DataFrame, feeds: Sequence[Feed] = STANDARD_FEEDS, min_score: float = 0.6
) -> DataFrame:
    """Return the ``closest_column`` and its match metrics for each unmapped field.

    ``fills_gap`` is the fraction of the field's records with no other value for that column.
    ``suggested_column`` is the closest column if ``score`` is at least ``min_score``, else null.
    """
    field_key = ["vendor", "field"]
    values = materialize(
        union_by_name(_extract_field_values(files, feed) for feed in feeds)
    )
    counts = materialize(_count_column_cooccurrences(values))
    field_counts = counts.filter(isnull("column")).drop("column")
    cooccurrences = counts.filter(isnotnull("column")).withColumnRenamed(
        "records", "both"
    )
    missing_rate = 1 - coalesce("both", lit(0)) / col("records")
    score = coalesce(col("value_similarity") * (1 + col("fills_gap")) / 2, lit(0.0))
    candidate = struct(score.alias("score"), "column", "value_similarity", "fills_gap")
    suggestion = when(col("best.score") >= min_score, col("best.column"))
    return (
        field_counts.join(_value_similarity(values), field_key, "left")
        .join(cooccurrences, [*field_key, "column"], "left")
        .withColumn("fills_gap", when(isnotnull("column"), missing_rate))
        .groupBy(*field_key, "records")
        .agg(F.max(candidate).alias("best"))
        .select(
            *field_key,
            "records",
            suggestion.alias("suggested_column"),
            col("best.column").alias("closest_column"),
            "best.score",
            "best.value_similarity",
            "best.fills_gap",
        )
    )
