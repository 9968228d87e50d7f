"""Rank facts by anomaly score to detect invalid traffic.

A campaign's baseline is the median of each of several ratios over its facts. Each fact is scored
by its residuals from that baseline, scaled by the vendor's median absolute deviation (MAD).
Click fraud shifts several ratios at once: high click-through rate, low cost per click and low
conversion rate. Residuals are scored under a heavy-tailed distribution so that this pattern
outranks a single extreme value, which is more likely a reporting error.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    try_divide,
    when,
)

from adtally.functions.numbers import is_finite
from adtally.operators.dedup import group_by_key
from adtally.operators.filters import filter_known_campaigns
from adtally.operators.lookup import join_on, look_up
from adtally.operators.ordering import with_position
from adtally.schema import CAMPAIGN_KEY, FACT_KEY, METRICS
from adtally.scratch import materialize

# Campaigns with fewer facts than this fall back to the vendor-level baseline.
_MIN_FACTS = 5
_MEDIAN_ACCURACY = 1_000
_MAD_TO_STDDEV = 1.4826
_MIN_STDDEV = 0.1
_DEGREES_OF_FREEDOM = 4


class _RatioSpec(NamedTuple):
    """A ratio of ``amount`` to ``exposure``, with reason codes for high and low anomalies."""

    amount: str
    exposure: str | None
    too_high: str
    too_low: str | None = None

    def units(self) -> Column:
        return col(f"usable_{self.exposure}") if self.exposure else lit(1.0)

    def surprise(self) -> Column:
        """Return the residual's anomaly score: the drop in Student's t log density from its peak."""
        residual = col(f"gap_{self.amount}")
        expected = col(f"expected_{self.amount}")
        stddev = col(f"usual_gap_{self.amount}") * _MAD_TO_STDDEV
        # Inflate the variance for small counts, which have more sampling noise.
        variance = greatest(stddev * stddev, lit(_MIN_STDDEV**2)) + 1 / (expected + 4)
        score = log1p(residual * residual / variance / _DEGREES_OF_FREEDOM) * (
            (_DEGREES_OF_FREEDOM + 1) / 2
        )
        return coalesce(score if self.too_low else when(residual > 0, score), lit(0.0))

    def reason(self) -> Column:
        return when(col(f"gap_{self.amount}") > 0, self.too_high).otherwise(
            self.too_low
        )


_RATIO_SPECS = (
    _RatioSpec("impressions", None, "impression_flood"),
    _RatioSpec("clicks", "impressions", "too_many_clicks"),
    _RatioSpec("conversions", "clicks", "too_many_conversions", "too_few_conversions"),
    _RatioSpec("spend", "clicks", "clicks_too_dear", "clicks_too_cheap"),
)


def _median(values: Column | str) -> Column:
    return percentile_approx(values, 0.5, _MEDIAN_ACCURACY)


def _with_valid_metrics(facts: DataFrame) -> DataFrame:
    """Add ``usable_<metric>``, which is null where the metric is negative, NaN or infinite."""
    return facts.withColumns(
        {
            f"usable_{m}": when(is_finite(m) & (col(m) >= 0), col(m) * 1.0)
            for m in METRICS
        }
    )


def _compute_baseline_ratios(facts: DataFrame) -> DataFrame:
    """Return each campaign's ``normal_<metric>`` baselines and their level (campaign or vendor)."""
    ratios = (
        _median(try_divide(f"usable_{ratio.amount}", ratio.units())).alias(ratio.amount)
        for ratio in _RATIO_SPECS
    )
    campaigns = materialize(
        group_by_key(facts, CAMPAIGN_KEY).agg(count("*").alias("n"), *ratios)
    )
    has_min_facts = col("n") >= _MIN_FACTS
    vendor_medians = (_median(metric).alias(f"typical_{metric}") for metric in METRICS)
    baselines = (
        when(has_min_facts, col(m)).otherwise(col(f"typical_{m}")).alias(f"normal_{m}")
        for m in METRICS
    )
    vendors = campaigns.filter(has_min_facts).groupBy("vendor").agg(*vendor_medians)
    baseline_level = when(has_min_facts, "campaign").otherwise("vendor")
    return join_on(campaigns, vendors, ["vendor"]).select(
        *CAMPAIGN_KEY, baseline_level.alias("compared_with"), *baselines
    )


def _with_log_residuals(facts: DataFrame) -> DataFrame:
    """Add the baseline prediction ``expected_<metric>`` and the log residual ``gap_<metric>``."""
    expected = {
        f"expected_{r.amount}": col(f"normal_{r.amount}") * r.units()
        for r in _RATIO_SPECS
    }
    residuals = {
        f"gap_{metric}": log(
            (col(f"usable_{metric}") + 1) / (col(f"expected_{metric}") + 1)
        )
        for metric in METRICS
    }
    with_baselines = look_up(facts, _compute_baseline_ratios(facts), CAMPAIGN_KEY)
    return with_baselines.withColumns(expected).withColumns(residuals)


def flag_suspicious_traffic(facts: DataFrame, min_score: float = 8.0) -> DataFrame:
    """Return facts with a ``score`` of at least ``min_score``, ranked by descending score.

    The score is the sum of the per-ratio anomaly scores, and ``reason`` identifies the largest
    contributor. Facts without an id cannot be scored and are excluded.
    """
    residuals = _with_log_residuals(
        _with_valid_metrics(filter_known_campaigns(facts).select(*FACT_KEY, *METRICS))
    )
    group_key = ["vendor", "compared_with"]
    mad_by_group = residuals.groupBy(*group_key).agg(
        *(
            _median(F.abs(f"gap_{metric}")).alias(f"usual_gap_{metric}")
            for metric in METRICS
        )
    )
    ratio_by_score_col = {f"surprise_{ratio.amount}": ratio for ratio in _RATIO_SPECS}
    reasons = (
        when(col(name) == greatest(*ratio_by_score_col), ratio.reason())
        for name, ratio in ratio_by_score_col.items()
    )
    # The explode blocks predicate pushdown, which would recompute the score in the filter.
    score = explode(array(sum(col(name) for name in ratio_by_score_col)))
    flagged = (
        look_up(residuals, mad_by_group, group_key)
        .withColumns(
            {name: ratio.surprise() for name, ratio in ratio_by_score_col.items()}
        )
        .withColumn("score", score)
        .filter(col("score") >= min_score)
        .withColumn("reason", coalesce(*reasons))
        .select(
            *FACT_KEY, *METRICS, "expected_clicks", "compared_with", "score", "reason"
        )
    )
    order_by = [desc("score"), *(asc(column) for column in (*FACT_KEY, *METRICS))]
    return with_position(materialize(flagged), order_by)
