"""Compare alternative partition layouts for the fact store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    median,
    struct,
    when,
    zeroifnull,
)

from adtally.operators.conform import union_by_name
from adtally.operators.lookup import look_up
from adtally.schema import FACT_KEY
from adtally.scratch import materialize

#: Candidate partition columns, keyed by layout name.
LAYOUTS = {
    "day": ("date_str",),
    "vendor": ("vendor",),
    "campaign": ("id",),
    "vendor_day": ("vendor", "date_str"),
    "vendor_day_campaign": ("vendor", "date_str", "id"),
}


def compare_layouts(
    facts: DataFrame, records: DataFrame, layouts: Mapping[str, Sequence[str]] = LAYOUTS
) -> DataFrame:
    """Measure partition skew and the overwrite impact of loading ``records`` for each layout.

    ``replaced_rows`` counts the stored rows in the ``batch_partitions`` the load would overwrite,
    and ``erased_rows`` counts the subset whose key is missing from the batch. Both inputs are
    aggregated once at the finest grain. The exact median buffers one entry per distinct partition
    size, which is at most ``sqrt(2 * n)`` entries for ``n`` rows.
    """
    partition_cols = list(
        dict.fromkeys(column for layout in layouts.values() for column in layout)
    )
    required_cols = list(dict.fromkeys([*FACT_KEY, *partition_cols]))
    batch = materialize(records.select(*required_cols).distinct())
    batch_keys = batch.select(*FACT_KEY).distinct().withColumn("returns", lit(True))
    grouped_facts = look_up(facts.select(*required_cols), batch_keys, FACT_KEY).groupBy(
        *partition_cols
    )
    base_stats = union_by_name(
        [
            grouped_facts.agg(
                count("*").alias("rows"), count_if(isnull("returns")).alias("gone")
            ),
            batch.select(*partition_cols, lit(True).alias("loaded")).distinct(),
        ]
    )

    def build_partition_key(name: str) -> Column:
        values = (
            when(lit(c in layouts[name]), col(c)).alias(c) for c in partition_cols
        )
        return struct(lit(name).alias("layout"), *values)

    partition_stats = (
        base_stats.select(
            inline(array(*map(build_partition_key, layouts))), "rows", "gone", "loaded"
        )
        .groupBy("layout", *partition_cols)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("gone").alias("gone"),
            F.max("loaded").alias("loaded"),
        )
    )
    layout_names = facts.sparkSession.range(1).select(
        explode(lit(list(layouts))).alias("layout")
    )
    measures = {
        "partitions": count("rows"),
        "largest_rows": F.max("rows"),
        "median_rows": median("rows"),
        "batch_partitions": count("loaded"),
        "replaced_rows": F.sum(when(col("loaded"), col("rows"))),
        "erased_rows": F.sum(when(col("loaded"), col("gone"))),
    }
    return (
        union_by_name([partition_stats, layout_names])
        .groupBy("layout")
        .agg(*(zeroifnull(measure).alias(name) for name, measure in measures.items()))
    )
