"""Estimate conversions for fact rows that do not report them.

Expected conversions are clicks times an overall rate times one factor per label. Factors are
fitted sequentially on the residuals of the previous ones and shrunk towards 1, so a campaign
with little history falls back to its platform's rate.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    rint,
    try_divide,
)

from adtally.feeds import CAMPAIGN_FEED
from adtally.functions.numbers import sum_counts
from adtally.functions.text import normalize_label
from adtally.operators.lookup import join_on
from adtally.scratch import materialize

_FACTOR_LABELS = ("platform", "id", "age_group")

# Pseudo-count, in conversions, of the prior that shrinks each factor towards 1.
_PRIOR_CONVERSIONS = 10


def _normalized_labels() -> dict[str, Column]:
    return {f"_{label}": normalize_label(label) for label in _FACTOR_LABELS}


@dataclass(frozen=True)
class ConversionModel:
    """An overall conversion rate per click and a factor lookup table for each label."""

    rate: float
    factors: dict[str, DataFrame]

    @classmethod
    def fit(cls, facts: DataFrame) -> "ConversionModel":
        """Fit the model in a single scan of facts that have clicks and conversions."""
        segment_totals = materialize(
            facts.withColumns(_normalized_labels())
            .groupBy(*_normalized_labels())
            .agg(
                sum_counts("clicks").alias("clicks"),
                sum_counts(greatest("conversions", lit(0))).alias("conversions"),
            )
        )
        [rate] = segment_totals.agg(
            try_divide(F.sum("conversions"), F.sum("clicks"))
        ).first()
        # Sum in integer thousandths so the total is order-independent and reruns are deterministic.
        expected = F.sum(rint(col("estimate") * 1000)) / 1000
        factor = (F.sum("conversions") + _PRIOR_CONVERSIONS) / (
            expected + _PRIOR_CONVERSIONS
        )
        model = cls(rate or 0.0, {})
        for label in _normalized_labels():
            factor_table = materialize(
                model._apply(segment_totals).groupBy(label).agg(factor.alias("_factor"))
            )
            model = cls(model.rate, {**model.factors, label: factor_table})
        return model

    def predict(self, facts: DataFrame) -> DataFrame:
        """Add an ``estimate`` column of expected conversions. Unseen labels have a factor of 1."""
        return self._apply(facts.withColumns(_normalized_labels())).select(
            *facts.columns, "estimate"
        )

    def _apply(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("estimate", col("clicks") * self.rate)
        for label, factor_table in self.factors.items():
            adjusted = col("estimate") * coalesce("_factor", lit(1.0))
            df = (
                join_on(df, factor_table, [label])
                .withColumn("estimate", adjusted)
                .drop("_factor")
            )
        return df


def estimate_missing_conversions(
    facts: DataFrame, as_of: date, vendor: str = CAMPAIGN_FEED.vendor
) -> DataFrame:
    """Train on a vendor's conversions before ``as_of`` and predict for its remaining facts.

    Later facts keep their actual conversions alongside the estimate so accuracy can be evaluated.
    """
    vendor_facts = facts.filter((col("vendor") == vendor) & (col("clicks") >= 0))
    is_training = isnotnull("conversions") & (col("date_str") < as_of.isoformat())
    estimates = ConversionModel.fit(vendor_facts.filter(is_training)).predict(
        vendor_facts.filter(~is_training)
    )
    return estimates.select(
        "id", "event_timestamp", "clicks", "conversions", "estimate"
    )
