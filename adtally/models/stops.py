"""Predict which active campaigns are about to stop.

A logistic regression is trained on one example per historical campaign-week: the features as
of that week, labelled by whether the campaign was inactive two weeks later.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    greatest,
    lag,
    lit,
    log,
    log1p,
    when,
)

from adtally.feeds import CAMPAIGN_FEED
from adtally.functions.text import normalize_label
from adtally.functions.times import parse_partition_date
from adtally.operators.filters import filter_valid_dates, filter_known_campaigns
from adtally.scratch import materialize

# An activity gap adds at most this many days to a campaign's age, so one very old outlier date
# does not deflate the reporting rate of a campaign that reports regularly.
_MAX_INACTIVE_DAYS = 56


def _campaign_weeks(facts: DataFrame, as_of: date) -> DataFrame:
    """Aggregate facts by campaign id and week. Week -1 ends the day before ``as_of``."""
    end_date = as_of + timedelta(days=13)
    status = normalize_label("status")
    return (
        filter_known_campaigns(filter_valid_dates(facts))
        .filter(col("date_str") <= end_date.isoformat())
        .withColumn("day", datediff(parse_partition_date("date_str"), lit(as_of)))
        .groupBy("id", floor(col("day") / 7).alias("week"))
        .agg(
            bit_count(bit_or(expr("shiftleft(1, pmod(day, 7))"))).alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max(when(status != "", array("event_timestamp", status)))[1].alias(
                "status"
            ),
            log1p(avg(F.abs(col("impressions").cast("double")))).alias("volume"),
        )
    )


def _build_examples(weeks: DataFrame) -> DataFrame:
    """Build each week's point-in-time features (``measures``) and its ``stopped`` label."""
    window = Window.partitionBy("id").orderBy("week")
    prior_weeks = window.rangeBetween(Window.unboundedPreceding, -1)
    week_end = col("week") * 7 + 6
    gap_days = col("first_day") - lag("last_day").over(window)
    weeks = weeks.withColumn("excess", greatest(gap_days - _MAX_INACTIVE_DAYS, lit(0)))
    age = week_end - F.min("first_day").over(window) - F.sum("excess").over(window)
    cumulative_days = F.sum("days").over(window)
    features = {
        "active_days": log("days"),
        "silent_days": week_end - col("last_day"),
        "days_seen": log(cumulative_days),
        "reporting_rate": log(cumulative_days / (age + 3)),
        "volume_change": coalesce(
            col("volume") - avg("volume").over(prior_weeks), lit(0.0)
        ),
        # A non-canonical spelling of an id rarely recurs.
        "stray_id": (col("id") != normalize_label("id")).cast("double"),
    }
    return weeks.select(
        "id",
        "week",
        "status",
        array_to_vector(array(*features.values())).alias("measures"),
        (count("*").over(window.rangeBetween(2, 2)) == 0).alias("stopped"),
    )


def _build_classifier() -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["status"], outputCol="status_flags", numFeatures=256
            ),
            VectorAssembler(
                inputCols=["measures", "status_flags"], outputCol="features"
            ),
            LogisticRegression(
                regParam=0.002, standardization=False, maxIter=40, tol=1e-5
            ),
        ]
    )


def predict_campaign_stop(
    facts: DataFrame, as_of: date, vendor: str = CAMPAIGN_FEED.vendor
) -> DataFrame:
    """Predict the stop probability of each campaign active in the week before ``as_of``.

    ``score`` is the probability of having no facts in the second week from ``as_of``, and
    ``stopped`` is true if the store has none for that week yet. Facts dated on or after
    ``as_of`` do not affect the scores.
    """
    weeks = materialize(
        _build_examples(_campaign_weeks(facts.filter(col("vendor") == vendor), as_of))
    )
    active_df = weeks.filter(col("week") == -1)
    training_df = weeks.filter(col("week") <= -3).withColumn(
        "label", col("stopped").cast("double")
    )
    total, positives = training_df.agg(count("*"), count_if("stopped")).first()
    if positives in (0, total):
        return active_df.select(
            "id", "stopped", lit((positives + 1) / (total + 2)).alias("score")
        )
    predictions = _build_classifier().fit(training_df).transform(active_df)
    # Round to six decimals to remove run-to-run floating-point noise from training.
    score = F.round(vector_to_array(col("probability"))[1], 6)
    return predictions.select("id", "stopped", score.alias("score"))
