"""Audits of which delivered records and values a load keeps or drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    equal_null,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from adtally.feeds import Feed
from adtally.functions.numbers import (
    amount_or_zero,
    count_or_zero,
    is_finite,
    parse_amount,
    parse_count,
    sum_money,
    nan_to_null,
)
from adtally.operators.conform import find_candidates
from adtally.operators.dedup import DEDUP_ORDER, group_by_key
from adtally.operators.lookup import join_on
from adtally.schema import FACT_KEY

_CTR_TOLERANCE = 0.001


def count_alias_usage(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Count how often each source path supplies a fact column and conflicts with a later alias."""
    deliveries, candidates = find_candidates(deliveries, feed)

    def encode_source(values: list[Column]) -> Column:
        """Return the first non-null value's 1-based index (0 if none), negated on a conflict."""
        indexes = (
            when(isnotnull(value), index) for index, value in enumerate(values, 1)
        )
        first_index = coalesce(*indexes, lit(0))
        if len(values) < 2:
            return first_index
        return first_index * when(
            equal_null(least(*values), greatest(*values)), 1
        ).otherwise(-1)

    def build_usage_struct(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            get(lit(["none", *candidates[column]]), F.abs(column)).alias("source"),
            when(col(column) < 0, col("count")).otherwise(0).alias("disputed"),
        )

    # There are few distinct alias combinations, so aggregate before exploding to a row per column.
    source_codes = (
        encode_source([*values.values()]).alias(column)
        for column, values in candidates.items()
    )
    return (
        deliveries.groupBy(*source_codes)
        .count()
        .select("count", inline(array(*map(build_usage_struct, candidates))))
        .groupBy("column_name", "source")
        .agg(F.sum("count").alias("records"), F.sum("disputed").alias("overruled"))
    )


def _versions(records: DataFrame) -> DataFrame:
    """Collapse exact duplicates into one row, with their count in ``copies``."""
    return records.groupBy(*FACT_KEY, *DEDUP_ORDER).agg(F.count("*").alias("copies"))


def find_duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Return the keys with conflicting records, along with their min and max clicks and spend."""
    return (
        _versions(records)
        .groupBy(*FACT_KEY)
        .agg(
            F.sum("copies").alias("records"),
            F.count("*").alias("versions"),
            F.min("clicks").alias("min_clicks"),
            F.max("clicks").alias("max_clicks"),
            F.min(nan_to_null("spend")).alias("min_spend"),
            F.max(nan_to_null("spend")).alias("max_spend"),
        )
        .filter(col("versions") > 1)
    )


def reconcile_load_stages(records: DataFrame) -> DataFrame:
    """Reconcile record counts, clicks and spend by deduplication and reporting outcome.

    The record retained for a key is ``reported``, ``reported_undated`` or excluded as
    ``no_clicks``. The rest are exact duplicates of it (``repeat``) or conflicting versions
    (``overruled``).
    """
    versions = _versions(records)
    version = struct(*DEDUP_ORDER, "copies")
    copies = col("copies")
    conflicts = (
        group_by_key(versions, FACT_KEY)
        .agg(F.max(version).alias("survivor"), F.count("*").alias("versions"))
        .filter(col("versions") > 1)
        .select(*FACT_KEY, "survivor")
    )

    def build_outcome(outcome: Column, count: Column) -> Column:
        return struct(outcome.alias("outcome"), count.cast("bigint").alias("count"))

    report_status = (
        when(isnull("clicks"), "no_clicks")
        .when(isnull("event_timestamp"), "reported_undated")
        .otherwise("reported")
    )
    outcomes = when(
        isnull("survivor") | (version == col("survivor")),
        array(
            build_outcome(report_status, lit(1)),
            build_outcome(lit("repeat"), copies - 1),
        ),
    ).otherwise(array(build_outcome(lit("overruled"), copies)))
    return (
        join_on(versions, conflicts, FACT_KEY)
        .select("vendor", "clicks", "spend", inline(outcomes))
        .filter(col("count") > 0)
        .groupBy("vendor", "outcome")
        .agg(
            F.sum("count").alias("records"),
            F.sum(count_or_zero("clicks") * col("count")).alias("total_clicks"),
            sum_money(amount_or_zero("spend") * col("count")).alias("total_spend"),
        )
    )


def check_reported_ctr(network_feed: DataFrame) -> DataFrame:
    """Count, per network, the rows whose reported CTR does not match clicks / impressions."""
    is_checkable = (col("impressions") > 0) & is_finite("ctr")
    ctr_diff = when(
        is_checkable, F.abs(col("ctr") - try_divide("clicks", "impressions"))
    )
    return (
        network_feed.select(
            "ad_network_id",
            parse_count("impressions").alias("impressions"),
            parse_count("clicks").alias("clicks"),
            parse_amount("ctr").alias("ctr"),
        )
        .withColumn("gap", ctr_diff)
        .groupBy("ad_network_id")
        .agg(
            F.count("*").alias("rows"),
            F.count("gap").alias("checked"),
            count_if(col("gap") > _CTR_TOLERANCE).alias("mismatches"),
        )
        .withColumn("mismatch_share", try_divide("mismatches", "checked"))
    )


def find_heavy_campaigns(records: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` ids by record count, plus the total count of records with an id.

    Exact counts are cheap because only the id is read and each task shuffles one count per id.
    """
    counts = (
        records.filter(isnotnull("id")).groupBy("id").agg(F.count("*").alias("records"))
    )
    total = counts.agg(F.sum("records")).scalar()
    return (
        counts.orderBy(desc("records"), "id")
        .limit(top_n)
        .withColumn("total_records", total)
    )
