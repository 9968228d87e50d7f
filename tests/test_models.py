"""Test models against holdout data, brute-force calculations and injected anomalies."""

import json
import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from adtally.models.conversions import estimate_missing_conversions
from adtally.models.field_mapping import suggest_field_mapping
from adtally.models.forecast import forecast_daily_clicks
from adtally.models.pricing import daily_price_index, trim_click_cost_outliers
from adtally.models.segments import cluster_campaigns
from adtally.models.stops import predict_campaign_stop
from adtally.models.traffic import flag_suspicious_traffic
from adtally.plans import models
from adtally.plans.models import HOLDOUT_START
from adtally.sources.archive import Archive
from tests.archives import read_table
from tests.building import make_fact, facts, table
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def sample(spark, sample_archive):
    return Archive(spark, sample_archive).facts()


def perturb_holdout(facts_df, **overrides):
    """Shuffle the facts and override the given columns on or after HOLDOUT_START."""
    is_holdout = col("date_str") >= str(HOLDOUT_START)
    updates = {
        name: when(is_holdout, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    return facts_df.repartition(5).withColumns(updates)


def test_conversion_estimates_beat_global_rate_baseline(sample):
    estimates = estimate_missing_conversions(sample, HOLDOUT_START).toPandas().dropna()
    train_df = sample.where(
        "vendor = 'vendor_a' AND clicks >= 0 AND date_str < '2025-04-14'"
    )
    train_df = train_df.dropna(subset="conversions")
    [global_rate] = train_df.agg(F.sum("conversions") / F.sum("clicks")).first()
    mae = (estimates.estimate - estimates.conversions).abs().mean()
    assert (
        mae
        < 0.6 * (estimates.clicks * global_rate - estimates.conversions).abs().mean()
    )


def test_holdout_conversions_do_not_leak_into_estimates(sample):
    original_df, perturbed_df = (
        estimate_missing_conversions(facts_df, HOLDOUT_START).drop("conversions")
        for facts_df in (sample, perturb_holdout(sample, conversions=1_000))
    )
    assert_same_rows(original_df, perturbed_df)


def test_non_training_facts_get_finite_nonnegative_estimates(spark, archive):
    estimates_df = models.estimate_missing_conversions(spark, archive)
    assert_matches_sql(
        estimates_df.drop("estimate"), models.UNTRAINED_FACTS_SQL, archive
    )
    assert all(0 <= row.estimate < math.inf for row in estimates_df.collect())


def test_estimates_are_zero_without_training_facts(spark):
    facts_df = facts(
        spark, make_fact(clicks=5), make_fact(time=None, clicks=5, conversions=5)
    )
    estimates_df = estimate_missing_conversions(facts_df, HOLDOUT_START)
    assert [row.estimate for row in estimates_df.collect()] == [0, 0]


def test_forecast_beats_mean_baseline_without_data_leakage(sample):
    forecast_df = forecast_daily_clicks(sample, HOLDOUT_START)
    forecasts = forecast_df.toPandas()
    error = (forecasts.forecast_clicks - forecasts.actual_clicks).abs().sum()
    assert (
        error < 0.92 * (forecasts.baseline_clicks - forecasts.actual_clicks).abs().sum()
    )
    perturbed_df = forecast_daily_clicks(
        perturb_holdout(sample, clicks=1_000, id="new"), HOLDOUT_START
    )
    assert_same_rows(
        forecast_df.drop("actual_clicks"), perturbed_df.drop("actual_clicks")
    )


def test_active_campaigns_get_finite_nonnegative_forecasts(spark, archive):
    forecast_df = models.forecast_daily_clicks(spark, archive)
    assert_matches_sql(
        forecast_df.drop("forecast_clicks"), models.FORECAST_DAYS_SQL, archive
    )
    assert all(0 <= row.forecast_clicks < math.inf for row in forecast_df.collect())


def test_stopped_campaigns_score_higher_without_data_leakage(sample):
    scores = (
        predict_campaign_stop(sample, HOLDOUT_START)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    stopped = scores.score[scores.stopped]
    running = scores.score[~scores.stopped]
    score_diffs = np.subtract.outer(stopped.to_numpy(), running.to_numpy())
    assert (np.sign(score_diffs).mean() + 1) / 2 > 0.8
    perturbed_df = predict_campaign_stop(
        perturb_holdout(sample, id="new", status="x"), HOLDOUT_START
    )
    assert (
        perturbed_df.toPandas().sort_values("id").score.to_list()
        == scores.score.to_list()
    )


def test_running_campaigns_get_valid_stop_probabilities(spark, archive):
    scores_df = models.predict_campaign_stop(spark, archive)
    assert_matches_sql(scores_df.drop("score"), models.RUNNING_CAMPAIGNS_SQL, archive)
    assert all(0 <= row.score <= 1 for row in scores_df.collect())


def test_stop_probability_is_one_half_without_history(spark):
    scores_df = predict_campaign_stop(facts(spark, make_fact()), date(2025, 3, 2))
    assert collect_rows(scores_df) == [("c1", True, 0.5)]


def test_clusters_are_compact_and_independent_of_row_order(sample):
    clustered_df = cluster_campaigns(sample)
    assignments = clustered_df.toPandas()
    points = np.log(
        assignments[["mean_impressions", "ctr", "cost_per_click"]].to_numpy()
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[assignments.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments.segment).mean() >= 0.99
    assert (
        squared_distances[assignments.index, assignments.segment].sum()
        <= 0.3 * (points**2).sum()
    )
    reordered_df = sample.repartition(7).sortWithinPartitions("spend")
    assert_same_rows(cluster_campaigns(reordered_df), clustered_df)


def test_clustering_features_use_valid_facts_per_campaign(spark, archive):
    features_df = models.cluster_campaigns(spark, archive).drop("segment")
    assert_matches_sql(features_df, models.CAMPAIGN_MEASURES_SQL, archive)


def test_identical_campaigns_share_one_segment(spark):
    facts_df = facts(
        spark,
        *(make_fact(campaign_id, impressions=10, spend=0.3) for campaign_id in "abc"),
    )
    assert [row.segment for row in cluster_campaigns(facts_df).collect()] == [0, 0, 0]


def test_models_handle_count_sums_exceeding_int64(spark):
    large_fact = make_fact(
        impressions=9 * 10**18, clicks=6 * 10**18, conversions=6 * 10**18, spend=1.0
    )
    facts_df = facts(
        spark, large_fact, large_fact, make_fact(time="2025-04-20 00:00:00", clicks=3)
    )
    assert cluster_campaigns(facts_df).first().ctr == pytest.approx(2 / 3)
    assert daily_price_index(facts_df, passes=1).first().price_index == pytest.approx(1)
    assert estimate_missing_conversions(
        facts_df, HOLDOUT_START
    ).first().estimate == pytest.approx(3)


def test_forecast_does_not_treat_resumed_campaign_as_new(spark):
    week = [f"2025-04-{day:02} 00:00:00" for day in range(7, 14)]
    rows = [
        make_fact(campaign_id, timestamp, clicks=10)
        for campaign_id in ("old", "new")
        for timestamp in week
    ]
    rows.append(make_fact("old", "2024-01-01 00:00:00"))
    forecast_df = forecast_daily_clicks(facts(spark, *rows), date(2025, 4, 14), days=1)
    assert_same_rows(
        forecast_df.select("id", "forecast_clicks"), [("old", 0.0), ("new", 10.0)]
    )


def test_stop_probability_uses_full_campaign_history(spark, sample_archive):
    old_timestamps = (datetime(2024, 1, 1) + timedelta(day) for day in range(100))
    rows = [make_fact("veteran", str(timestamp)) for timestamp in old_timestamps]
    rows += [
        make_fact(campaign_id, "2025-04-10 00:00:00")
        for campaign_id in ("veteran", "novice")
    ]
    facts_df = Archive(spark, sample_archive).facts().unionByName(facts(spark, *rows))
    scores = dict(
        predict_campaign_stop(facts_df, date(2025, 4, 14))
        .select("id", "score")
        .collect()
    )
    assert abs(scores["veteran"] - scores["novice"]) > 0.01


def test_outlier_trimming_matches_brute_force(spark, archive):
    groups, expected = defaultdict(list), []
    for row in read_table(archive, "fact_store"):
        if (row["clicks"] or 0) > 0 and 0 < (row["spend"] or 0) < math.inf:
            groups[row["vendor"], row["platform"]].append(
                math.log(row["spend"] / row["clicks"])
            )
    for key, log_costs in groups.items():
        inliers, previous_count = log_costs, None
        while len(inliers) != previous_count:
            previous_count, mean = len(inliers), math.fsum(inliers) / len(inliers)
            stddev = math.sqrt(
                math.fsum((cost - mean) ** 2 for cost in inliers) / len(inliers)
            )
            inliers = [
                cost for cost in inliers if abs(cost - mean) <= 3 * stddev + 1e-9
            ]
        bounds = (math.exp(mean + stddev * z_score) for z_score in (0, -3, 3))
        expected.append((*key, len(log_costs), len(log_costs) - len(inliers), *bounds))
    actual_df = trim_click_cost_outliers(Archive(spark, archive).facts())
    assert_same_rows(actual_df, expected)


def test_price_index_is_independent_of_campaign_mix(spark):
    day1 = "2025-03-01 00:00:00"
    day2 = "2025-03-02 00:00:00"
    rows = [make_fact("cheap", day1, spend=1.0), make_fact("cheap", day2, spend=1.0)]
    index_df = daily_price_index(
        facts(spark, *rows, make_fact("dear", day2, spend=9.0)), passes=3
    )
    assert_same_rows(
        index_df, [("2025-03-01", 1, 1.0, 1.0), ("2025-03-02", 2, 5.0, 1.0)]
    )


def test_injected_click_floods_rank_first_and_normal_facts_are_not_flagged(spark):
    rng = np.random.default_rng(6)
    rows = []
    injected_keys = set()
    for campaign_id in map(str, range(30)):
        ctr = rng.uniform(0.003, 0.08)
        cost_per_click = rng.uniform(0.2, 3)
        for hour in range(40):
            timestamp = str(datetime(2025, 3, 1) + timedelta(hours=hour))
            impressions = int(rng.lognormal(9, 0.4))
            clicks = int(rng.poisson(impressions * ctr * rng.lognormal(0, 0.15)))
            metrics = {
                "impressions": impressions,
                "conversions": int(rng.binomial(clicks, 0.08)),
                "spend": float(clicks * cost_per_click * rng.lognormal(0, 0.15)),
            }
            if rng.random() < 0.01:
                clicks *= 10
                injected_keys.add((campaign_id, timestamp))
            rows.append(make_fact(campaign_id, timestamp, clicks=clicks, **metrics))
    inflated_spend_row = {
        **rows[0],
        "event_timestamp": None,
        "spend": rows[0]["spend"] * 100,
    }
    unscorable_rows = [
        make_fact("0", clicks=None, spend=math.nan),
        make_fact("1", clicks=-5),
        make_fact(None),
        make_fact("x"),
    ]
    flagged = flag_suspicious_traffic(
        facts(spark, *rows, inflated_spend_row, *unscorable_rows)
    ).collect()
    assert [row.position for row in flagged] == list(range(1, len(injected_keys) + 2))
    assert {(row.id, row.event_timestamp) for row in flagged[:-1]} == injected_keys
    assert (flagged[-1].event_timestamp, flagged[-1].reason) == (
        None,
        "clicks_too_dear",
    )


def test_flagged_facts_get_finite_anomaly_scores(spark, archive):
    flagged = models.flag_suspicious_traffic(spark, archive).collect()
    assert all(8 <= row.score < math.inf and row.reason for row in flagged)


def test_renamed_fields_map_to_target_columns(spark, sample_archive):
    renamed_fields = {
        "campaign_name": ("/k1", "name"),
        "vendor_timestamp": ("/k2", "event_timestamp"),
        "status": ("/k3", "status"),
        "impressions": ("/metrics/k4", "impressions"),
        "clicks": ("/metrics/k5", "clicks"),
        "conversions": ("/metrics/k6", "conversions"),
        "ad_network_id": ("k7", "id"),
        "report_date": ("k8", "event_timestamp"),
        "spend_usd": ("k9", "spend"),
    }
    files = read_table(sample_archive, "landing_files")
    for file in random.Random(7).sample(files, 40):
        for name, (field, _) in renamed_fields.items():
            file["content"] = file["content"].replace(name, field.rpartition("/")[2])
    unknown_fields_json = json.dumps(
        {"campaign_id": "c1", "checksum": "::9::", "nothing": None}
    )
    files.append(
        {**files[0], "file_name": "strange.json", "content": unknown_fields_json}
    )
    mapping_rows = suggest_field_mapping(
        table(spark, "landing_files", *files)
    ).collect()
    suggestions = {row.field: row.suggested_column for row in mapping_rows}
    assert {field: suggestions[field] for field, _ in renamed_fields.values()} == dict(
        renamed_fields.values()
    )
    for unmapped_field in (
        "/checksum",
        "/extra_field",
        "/audience/interests/*",
        "ctr",
        "device_type",
    ):
        assert suggestions[unmapped_field] is None
