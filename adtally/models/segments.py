"""Cluster campaigns into segments by volume, click-through rate and cost per click."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, isnotnull, lit, log, stddev_pop

from adtally.functions.numbers import sum_counts, sum_money
from adtally.operators.filters import filter_paid_clicks
from adtally.schema import CAMPAIGN_KEY
from adtally.scratch import checkpoint, materialize

_FEATURES = ("mean_impressions", "ctr", "cost_per_click")
_CAMPAIGNS_PER_TASK = 20_000


def _build_campaign_features(facts: DataFrame) -> DataFrame:
    return (
        filter_paid_clicks(facts)
        .filter(isnotnull("id") & (col("impressions") > 0))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            avg("impressions").alias("mean_impressions"),
            (sum_counts("clicks") / sum_counts("impressions")).alias("ctr"),
            (sum_money("spend") / sum_counts("clicks")).alias("cost_per_click"),
        )
    )


def _log_standardize(feature: str, mean: float, stddev: float) -> Column:
    # Round away floating-point noise that depends on summation order.
    mean, stddev = round(mean, 9), round(stddev, 9)
    return (log(feature) - mean) / stddev if stddev else lit(0.0)


def cluster_campaigns(
    facts: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each campaign a ``segment`` using k-means on standardized log features.

    Segments are numbered from 0 in ascending order of volume. The result is deterministic.
    """
    campaigns = materialize(_build_campaign_features(facts))
    moments = (array(avg(log(name)), stddev_pop(log(name))) for name in _FEATURES)
    count, *scales = campaigns.agg(F.count("*"), *moments).first()
    if not any(round(stddev or 0, 9) for _, stddev in scales):
        return campaigns.withColumn("segment", lit(0).cast("bigint"))

    features = array(
        *(_log_standardize(name, *scale) for name, scale in zip(_FEATURES, scales))
    )
    # K-means initialization samples by partition and row order, so make both deterministic.
    training_df = checkpoint(
        campaigns.repartition(math.ceil(count / _CAMPAIGNS_PER_TASK), *CAMPAIGN_KEY)
        .sortWithinPartitions("id", "vendor")
        .withColumn("features", array_to_vector(features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(training_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(training_df).select(
        *campaigns.columns,
        get(segment_ids, "prediction").cast("bigint").alias("segment"),
    )
