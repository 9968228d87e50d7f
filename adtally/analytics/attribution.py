"""Reports on detail that the fact schema discards: interests, devices and breakdown rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    col,
    count,
    count_distinct,
    explode_outer,
    flatten,
    greatest,
    isnotnull,
    lit,
    split,
    struct,
    transform,
)

from adtally.feeds import CAMPAIGN_FEED, NETWORK_FEED
from adtally.functions.numbers import amount_or_zero, sum_metrics
from adtally.functions.text import normalize_label
from adtally.operators.conform import conform, union_by_name
from adtally.operators.dedup import DEDUP_ORDER, group_by_key, deduplicate_by_max
from adtally.operators.filters import filter_known_clicks
from adtally.operators.lookup import join_on

_BREAKDOWN_KEY = ("id", "date_str", "region", "device_type")
_BREAKDOWN_ORDER = ("received_at", "clicks", "impressions", "spend")


def _sum_allocated_metrics(split_count: Column | str) -> list[Column]:
    """Sum spend and clicks after dividing each row's values by ``split_count`` (minimum 1)."""
    divisor = greatest(split_count, lit(1))
    return [
        F.sum(amount_or_zero("spend") / divisor).alias("attributed_spend"),
        F.sum(col("clicks") / divisor).alias("attributed_clicks"),
    ]


def allocate_spend_by_interest(campaign_df: DataFrame) -> DataFrame:
    """Allocate each vendor A fact evenly across its interests, preserving overall totals.

    Interests are collected from all source records with the fact's key. Facts with no interests
    are allocated to a null interest.
    """
    key_cols = ["id", "event_timestamp"]
    interest_arrays = array_compact(
        array("audience.interests", "data.audience.interests")
    )
    records = conform(
        campaign_df.withColumn("interests", flatten(interest_arrays)),
        CAMPAIGN_FEED,
        keep=["interests"],
    )
    interests = (
        records.select(*key_cols, explode_outer("interests").alias("interest"))
        .filter(isnotnull("interest"))
        .distinct()
    )
    # A single aggregation over the union deduplicates records and counts interests per key.
    dedup_candidates = records.select(*key_cols, struct(*DEDUP_ORDER).alias("content"))
    facts = (
        group_by_key(union_by_name([dedup_candidates, interests]), key_cols)
        .agg(F.max("content").alias("survivor"), count("interest").alias("parts"))
        .select(*key_cols, "survivor.clicks", "survivor.spend", "parts")
    )
    return (
        join_on(filter_known_clicks(facts), interests, key_cols)
        .groupBy("interest")
        .agg(
            count("*").alias("facts"),
            count_distinct("id").alias("campaigns"),
            *_sum_allocated_metrics("parts"),
        )
    )


def get_latest_breakdowns(network_df: DataFrame) -> DataFrame:
    """Return vendor B's latest row per network, day, region and device, excluding null dates."""
    records = conform(network_df, NETWORK_FEED, keep=["device_type", "received_at"])
    projected = records.select(*_BREAKDOWN_KEY, *_BREAKDOWN_ORDER, "event_timestamp")
    latest = deduplicate_by_max(projected, _BREAKDOWN_KEY, _BREAKDOWN_ORDER)
    # Filtering out null timestamps any earlier would make Spark parse every date twice.
    return latest.filter(isnotnull("event_timestamp"))


def sum_network_breakdowns(network_df: DataFrame) -> DataFrame:
    """Sum all breakdowns per network and day; the store keeps only one region and device row."""
    return (
        get_latest_breakdowns(network_df)
        .groupBy("id", "date_str")
        .agg(
            count("*").alias("breakdowns"),
            *sum_metrics("impressions", "clicks", "spend"),
        )
    )


def allocate_spend_by_device(network_df: DataFrame) -> DataFrame:
    """Allocate each vendor B row evenly across its devices and sum by region and device."""
    devices = transform(
        split("device_type", ","), lambda device: normalize_label(device)
    )
    return (
        filter_known_clicks(get_latest_breakdowns(network_df))
        .withColumn("devices", array_distinct(array_remove(devices, "")))
        .withColumn("device", explode_outer("devices"))
        .groupBy("region", "device")
        .agg(count("*").alias("rows"), *_sum_allocated_metrics(array_size("devices")))
    )
