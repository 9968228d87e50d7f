"""Approximate reports computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from adtally.functions.numbers import is_finite
from adtally.functions.times import extract_month_str, week_start
from adtally.operators.filters import filter_campaign_facts

# A theta sketch keeps the 2**14 smallest hashes (at most 128 KiB). It is exact up to that many
# ids, with a 0.8% standard error beyond. Input order and duplicates do not affect the estimate.
_SKETCH_BITS = 14
_SKETCH_SCHEMA = "vendor string, date_str string, sketch binary"

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_COST_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def save_campaign_sketches(facts: DataFrame, path: str) -> None:
    """Append one theta sketch of active campaign ids per vendor and day.

    Merging sketches does not double count, so each new batch can safely be appended.
    """
    # Hash the ids first because sketches ignore empty strings.
    hashed_ids = filter_campaign_facts(facts).select(
        "vendor", "date_str", xxhash64("id").alias("id")
    )
    sketches = hashed_ids.groupBy("vendor", "date_str").agg(
        theta_sketch_agg("id", _SKETCH_BITS).alias("sketch")
    )
    sketches.write.mode("append").parquet(path)


def estimate_campaigns_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimate active campaign counts per day, week, month and overall from saved sketches."""
    periods = {
        "day": col("date_str"),
        "week": week_start("date_str").cast("string"),
        "month": extract_month_str("date_str"),
        "all": lit("all"),
    }
    return (
        spark.read.schema(_SKETCH_SCHEMA)
        .parquet(path)
        .withColumns(periods)
        .unpivot(["vendor", "sketch"], list(periods), "level", "period")
        .groupBy("vendor", "level", "period")
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "campaigns"
            )
        )
    )


def click_cost_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 cost per click for each vendor and region."""
    cost_per_click = col("spend") / col("clicks")
    quantiles = percentile_approx(
        cost_per_click, list(_COST_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        facts.filter((col("clicks") > 0) & is_finite("spend"))
        .groupBy("vendor", "region")
        .agg(count("*").alias("rows"), quantiles.alias("costs"))
        .withColumns(
            {name: get("costs", index) for index, name in enumerate(_COST_QUANTILES)}
        )
        .drop("costs")
    )
