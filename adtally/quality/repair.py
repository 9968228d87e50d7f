"""Apply manually maintained corrections and defaults to fact labels, and suggest new rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    isnotnull,
    lit,
    map_from_entries,
    min_by,
    struct,
    try_element_at,
    when,
)

from adtally.functions.text import normalize_label
from adtally.operators.dedup import group_by_key
from adtally.operators.lookup import MAX_BROADCAST_BYTES, broadcast_if_small, join_on
from adtally.schema import LABELS
from adtally.scratch import materialize


def _resolve_rule_conflicts(rules: DataFrame) -> DataFrame:
    """Resolve conflicting rules to one row per column and bad value, to prevent join fan-out."""
    has_vendor = isnotnull("vendor")
    return (
        rules.filter(col("column_name").isin(*LABELS))
        .groupBy("column_name", "bad_value", "vendor")
        .agg(min_by("new_value", "rule_id").alias("new_value"))
        .groupBy("column_name", "bad_value")
        .agg(
            map_from_entries(
                collect_list(when(has_vendor, struct("vendor", "new_value")))
            ).alias("for_vendor"),
            F.max(when(~has_vendor, col("new_value"))).alias("for_any"),
        )
    )


def repair_labels(
    facts: DataFrame, rules: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Apply at most one rule to each label and count each row's changed values in ``repairs``.

    A rule has ``rule_id``, ``vendor``, ``column_name``, ``bad_value`` and ``new_value``. A
    null vendor matches every vendor, and a null bad value sets a default for null labels.
    Vendor-specific rules take precedence, with ties broken by the lowest ``rule_id``.
    """
    resolved_rules = broadcast_if_small(
        materialize(_resolve_rule_conflicts(rules)), max_broadcast_bytes
    )
    repaired = facts.withColumn("repairs", lit(0).cast("bigint"))
    for label in LABELS:
        label_rules = resolved_rules.filter(col("column_name") == label).select(
            col("bad_value").alias(label), "for_vendor", "for_any"
        )
        new_value = coalesce(try_element_at("for_vendor", "vendor"), "for_any", label)
        changed = (~equal_null(new_value, label)).cast("bigint")
        repaired = (
            join_on(repaired, label_rules, [label])
            .withColumns({label: new_value, "repairs": col("repairs") + changed})
            .drop("for_vendor", "for_any")
        )
    return repaired


def suggest_repair_rules(facts: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Suggest rules that map variants of a label to the vendor's canonical value.

    Variants differ only in case and surrounding spaces. The canonical value is the most frequent,
    with ties going to the smallest. ``rows`` is the number of rows a rule would change.
    """
    group_cols = ["vendor", "column_name", "folded"]
    variant_counts = materialize(
        facts.unpivot("vendor", list(labels), "column_name", "bad_value")
        .filter(isnotnull("bad_value"))
        .groupBy("vendor", "column_name", "bad_value")
        .agg(count("*").alias("rows"))
        .withColumn("folded", normalize_label("bad_value"))
    )
    canonical_values = (
        group_by_key(variant_counts, group_cols)
        .agg(min_by("bad_value", struct(-col("rows"), "bad_value")).alias("new_value"))
        .select(*group_cols, "new_value")
    )
    return (
        join_on(variant_counts, canonical_values, group_cols)
        .filter(col("bad_value") != col("new_value"))
        .select("vendor", "column_name", "bad_value", "new_value", "rows")
    )
