"""Cost-per-click models: outlier bounds, a daily price index and spend elasticity."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    stddev_pop,
)

from adtally.functions.numbers import sum_counts, sum_money
from adtally.operators.filters import (
    filter_valid_dates,
    filter_known_campaigns,
    filter_paid_clicks,
)
from adtally.operators.lookup import join_on
from adtally.schema import CAMPAIGN_KEY
from adtally.scratch import materialize
from adtally.session import cached

_PLATFORM_KEY = ["vendor", "platform"]

# A log cost is an outlier if it is more than this many standard deviations from the mean,
# plus a tolerance for floating-point error.
_MAX_DEVIATIONS = 3
_EPSILON = 1e-9


def _trim_iteratively(costs: DataFrame, groups: DataFrame) -> DataFrame:
    """Sigma-clip groups of any size, with one aggregation over unconverged groups per iteration.

    The retained costs always form an interval, so each group's state is just its two bounds.
    """
    log_cost = col("log_cost")
    margin = col("spread") * _MAX_DEVIATIONS + _EPSILON
    initial_state = {
        "kept": 0,
        "mean": 0.0,
        "spread": 0.0,
        "low": -math.inf,
        "high": math.inf,
    }
    bounds = groups.withColumns(
        {name: lit(value) for name, value in initial_state.items()}
    )
    bounds = bounds.withColumn("settled", lit(False))
    while not (unconverged := bounds.filter("NOT settled")).isEmpty():
        updated_bounds = (
            join_on(costs, unconverged, _PLATFORM_KEY, "inner")
            .filter(log_cost.between(col("low"), col("high")))
            .groupBy(*_PLATFORM_KEY, "rows", "low", "high")
            .agg(
                count("*").alias("kept"),
                avg(log_cost).alias("mean"),
                stddev_pop(log_cost).alias("spread"),
                F.min(log_cost).alias("least"),
                F.max(log_cost).alias("greatest"),
            )
            .withColumn("low", greatest("low", col("mean") - margin))
            .withColumn("high", least("high", col("mean") + margin))
            .withColumn("settled", expr("least >= low AND greatest <= high"))
            .drop("least", "greatest")
        )
        bounds = materialize(bounds.filter("settled").unionByName(updated_bounds))
    return bounds.drop("low", "high", "settled")


def trim_click_cost_outliers(facts: DataFrame) -> DataFrame:
    """Estimate each platform's cost-per-click range by removing outliers until convergence."""
    log_cost = log(col("spend") / col("clicks"))
    costs = materialize(
        filter_paid_clicks(facts).select(*_PLATFORM_KEY, log_cost.alias("log_cost"))
    )
    groups = materialize(costs.groupBy(*_PLATFORM_KEY).agg(count("*").alias("rows")))

    def z_score_to_cost(z_score: int) -> Column:
        return exp(col("mean") + col("spread") * z_score)

    return _trim_iteratively(costs, groups).select(
        *_PLATFORM_KEY,
        "rows",
        (col("rows") - col("kept")).alias("outliers"),
        z_score_to_cost(0).alias("typical_cost"),
        z_score_to_cost(-_MAX_DEVIATIONS).alias("low_cost"),
        z_score_to_cost(_MAX_DEVIATIONS).alias("high_cost"),
    )


def daily_price_index(facts: DataFrame, passes: int = 10) -> DataFrame:
    """Compute a daily cost-per-click index that controls for campaign mix.

    Spend is modelled as clicks times a campaign price times a daily index, and the two factors
    are fitted alternately. The index is normalized to a mean of 1.
    """
    campaign_window = Window.partitionBy(*CAMPAIGN_KEY)
    # These rows stay partitioned by campaign, so each iteration shuffles only daily sums.
    campaign_days = (
        filter_known_campaigns(filter_valid_dates(filter_paid_clicks(facts)))
        .groupBy(*CAMPAIGN_KEY, "date_str")
        .agg(sum_money("spend").alias("spend"), sum_counts("clicks").alias("clicks"))
        .withColumn("campaign_spend", F.sum("spend").over(campaign_window))
    )
    clicks = col("clicks")
    price = col("campaign_spend") / F.sum(clicks * col("index")).over(campaign_window)
    daily_aggs = [
        count("*").alias("campaigns"),
        (sum_money("spend") / F.sum(clicks)).alias("cost_per_click"),
        (F.sum("spend") / F.sum(clicks * col("price"))).alias("index"),
    ]
    with cached(campaign_days) as cached_df:
        indexed = cached_df.withColumn("index", lit(1.0))
        for _ in range(passes):
            daily_df = (
                indexed.withColumn("price", price).groupBy("date_str").agg(*daily_aggs)
            )
            # Safe to broadcast: there is at most one row per calendar day.
            indexed = cached_df.join(
                broadcast(daily_df.select("date_str", "index")), "date_str"
            )
        daily_df = materialize(daily_df)
    mean_index = daily_df.agg(avg("index")).scalar()
    return daily_df.withColumn("price_index", col("index") / mean_index).drop("index")


def fit_spend_response(facts: DataFrame, min_rows: int = 20) -> DataFrame:
    """Regress log clicks on log spend per campaign. Elasticity < 1 means diminishing returns."""
    log_clicks = log("clicks")
    log_spend = log("spend")
    has_variance = (F.min("spend") < F.max("spend")) & (
        F.min("clicks") < F.max("clicks")
    )
    return (
        filter_known_campaigns(filter_paid_clicks(facts))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            count("*").alias("rows"),
            regr_slope(log_clicks, log_spend).alias("elasticity"),
            exp(regr_intercept(log_clicks, log_spend)).alias("clicks_at_one_dollar"),
            regr_r2(log_clicks, log_spend).alias("r_squared"),
            has_variance.alias("varies"),
        )
        .filter(col("varies") & (col("rows") >= min_rows))
        .drop("varies")
    )
