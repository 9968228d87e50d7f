"""Test approximate results against exact brute-force calculations."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count_if, lit

from adtally.analytics.estimates import (
    estimate_campaigns_by_period,
    save_campaign_sketches,
)
from adtally.analytics.identity import find_similar_campaign_names
from adtally.operators import similarity
from adtally.operators.key_filter import save_key_filter, screen_keys
from adtally.plans import campaigns, conforming, estimates
from adtally.schema import FACT_KEY, RECORD_COLUMNS
from tests.archives import read_table
from tests.building import make_fact, facts
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture
def stored(archive):
    return read_table(archive, "fact_store")


def test_campaign_counts_per_period_are_exact_at_low_cardinality(
    spark, archive, stored
):
    ids_by_period = defaultdict(set)
    for row in stored:
        day = row["date_str"]
        if (
            row["clicks"] is not None
            and row["id"] is not None
            and day != "invalid_date"
        ):
            monday = date.fromisoformat(day) - timedelta(
                date.fromisoformat(day).weekday()
            )
            for period in (
                ("day", day),
                ("week", str(monday)),
                ("month", day[:7]),
                ("all", "all"),
            ):
                ids_by_period[row["vendor"], *period].add(row["id"])
    expected = [(*key, len(ids)) for key, ids in ids_by_period.items()]
    assert_same_rows(estimates.approx_campaigns_by_period(spark, archive), expected)


def create_sequential_facts(spark, start, end, timestamp):
    return spark.range(start, end).select(
        col("id").cast("string"),
        *(
            lit(value).alias(name)
            for name, value in make_fact(time=timestamp).items()
            if name != "id"
        ),
    )


def test_campaign_sketches_are_accurate_and_idempotent_at_high_cardinality(
    spark, tmp_path
):
    batches = [
        (0, 100_000, "2025-03-01 00:00:00"),
        (50_000, 200_000, "2025-03-02 00:00:00"),
    ]
    for batch in batches:
        save_campaign_sketches(create_sequential_facts(spark, *batch), str(tmp_path))
    initial_estimates = collect_rows(estimate_campaigns_by_period(spark, str(tmp_path)))
    for *_, period, estimate in initial_estimates:
        exact_count = {"2025-03-01": 100_000, "2025-03-02": 150_000}.get(
            period, 200_000
        )
        assert estimate == pytest.approx(exact_count, rel=0.03)
    save_campaign_sketches(
        create_sequential_facts(spark, *batches[0]).repartition(3), str(tmp_path)
    )
    assert_same_rows(
        estimate_campaigns_by_period(spark, str(tmp_path)), initial_estimates
    )


def test_cost_quantile_rank_error_is_within_half_a_percent(spark, archive, stored):
    groups = defaultdict(list)
    for row in stored:
        if (
            (row["clicks"] or 0) > 0
            and row["spend"] is not None
            and math.isfinite(row["spend"])
        ):
            groups[row["vendor"], row["region"]].append(row["spend"] / row["clicks"])
    actual = collect_rows(estimates.approx_click_cost_quantiles(spark, archive))
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(v)) for key, v in groups.items()]
    )
    for vendor, region, count, *quantiles in actual:
        costs = sorted(groups[vendor, region])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count), count)
            assert costs[min_rank - 1] <= estimate <= costs[max_rank - 1]


def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, archive, stored
):
    stored_keys = {tuple(row[column] for column in FACT_KEY) for row in stored}
    actual = collect_rows(estimates.screen_redelivered_keys(spark, archive))
    keys_sql = f"SELECT {', '.join(FACT_KEY)} FROM ({conforming.DEDUP_EVENTS_SQL})"
    assert_same_rows([row[:3] for row in actual], run_sql(keys_sql, archive)[1])
    assert {row[3] for row in actual if row[:3] in stored_keys} == {True}
    new_key_flags = [row[3] for row in actual if row[:3] not in stored_keys]
    assert sum(new_key_flags) <= max(10, 0.02 * len(new_key_flags))


def test_key_filter_matches_null_timestamp_fact_in_dated_partition(spark, tmp_path):
    save_key_filter(
        facts(spark, make_fact(time=None, date_str="2025-03-01")), str(tmp_path)
    )
    assert (
        screen_keys(facts(spark, make_fact(time=None)), str(tmp_path))
        .first()
        .maybe_stored
    )


def test_key_filter_false_positive_rate_is_under_one_percent_at_capacity(
    spark, tmp_path
):
    timestamp = "2025-03-01 00:00:00"
    save_key_filter(create_sequential_facts(spark, 0, 50_000, timestamp), str(tmp_path))
    screened_df = screen_keys(
        create_sequential_facts(spark, 0, 100_000, timestamp), str(tmp_path)
    )
    is_stored = col("id").cast("bigint") < 50_000
    match_counts = dict(
        screened_df.groupBy(is_stored).agg(count_if("maybe_stored")).collect()
    )
    assert match_counts[True] == 50_000
    assert match_counts[False] < 500


def test_audit_sample_is_uniform_within_each_stratum(spark, archive, stored):
    strata = defaultdict(list)
    for row in stored:
        strata[row["vendor"], row["date_str"]].append(row)
    sampled_rows = (
        estimates.sample_facts_for_audit(spark, archive).toArrow().to_pylist()
    )
    sizes = Counter((row["vendor"], row["date_str"]) for row in sampled_rows)
    assert sizes == {stratum: min(20, len(rows)) for stratum, rows in strata.items()}

    def to_multiset(rows):
        return Counter(
            tuple("NaN" if r[c] != r[c] else r[c] for c in RECORD_COLUMNS) for r in rows
        )

    def clicks_key(row):
        return -math.inf if row["clicks"] is None else row["clicks"]

    assert to_multiset(sampled_rows) <= to_multiset(stored)
    ranks = []
    for row in sampled_rows:
        stratum_rows = strata[row["vendor"], row["date_str"]]
        assert (row["stratum_rows"], row["weight"]) == (
            len(stratum_rows),
            max(len(stratum_rows) / 20, 1),
        )
        doubled_rank = sum(
            (clicks_key(r) < clicks_key(row)) + (clicks_key(r) <= clicks_key(row))
            for r in stratum_rows
        )
        ranks.append(doubled_rank / 2 / len(stratum_rows))
    assert 0.45 < sum(ranks) / len(ranks) < 0.55


def assert_similar_pairs(actual, names):
    def get_trigrams(name):
        text = re.sub(r"[ \t\r\n]+", " ", name.encode().lower().decode()).strip(" ")
        return {text[start : start + 3] for start in range(len(text) - 2)}

    trigrams = {
        name: get_trigrams(name) for name in sorted(names) if get_trigrams(name)
    }
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    )
    expected = {pair for pair in pairs if pair[2] >= 0.8}
    missed = expected - set(actual)
    assert expected and len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(missed) <= 0.01 * len(expected) and all(pair[2] < 1 for pair in missed)


def test_finds_similar_names_in_fact_store(spark, archive, stored):
    actual = collect_rows(campaigns.similar_campaign_names(spark, archive))
    assert_similar_pairs(actual, {row["name"] for row in stored} - {None})


def test_finds_similar_names_in_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_CROWDED_ABOVE", 5)
    monkeypatch.setattr(similarity, "_TILE_SIZE", 7)
    rng = random.Random(5)
    names = {f"Quiet harbor lantern sale {rng.randrange(3_000)}" for _ in range(150)}
    names |= {
        "abab",
        "ABABAB",
        " baba\n",
        "ab",
        "AB",
        "",
        "\U0001f600" * 3,
        "\U0001f600" * 9,
    }
    pairs_df = find_similar_campaign_names(
        facts(spark, make_fact(), *(make_fact(name=name) for name in names))
    )
    assert_similar_pairs(collect_rows(pairs_df), names)
