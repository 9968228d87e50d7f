"""Test number and timestamp parsing, monetary sums, trigrams and column hashing."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally import CAMPAIGN_FEED, NETWORK_FEED
from adtally.functions.keys import hash_columns
from adtally.functions.numbers import parse_amount, parse_count, sum_money, to_cents
from adtally.functions.text import normalize_name, trigrams
from adtally.functions.times import parse_instant, format_instant
from adtally.session import session_settings
from tests import by_hand
from tests.comparing import assert_same_rows

COUNTS = {
    "12": 12,
    " +12\t": 12,
    "7.9": 7,
    "-7.9": -7,
    "\x0b007\r\n": 7,
    "9223372036854775807.9": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    **dict.fromkeys(
        ["9223372036854775808", "1e3", "1,234", "$5", "1 2", "٣", "-", "", None]
    ),
}
AMOUNTS = {
    " 5.25 ": 5.25,
    "-1.2e+03": -1200.0,
    ".5": 0.5,
    "nAn": math.nan,
    "+INFINITY": math.inf,
    "-inf\n": -math.inf,
    **dict.fromkeys(
        ["5d", "5f", "0x1p3", "1,5", "1,234.5", "$5.00", "2%", "1e", ".", "", None]
    ),
}
DATES = {
    "2024-01-15": "2024-01-15 00:00:00",
    "2024/01/16": "2024-01-16 00:00:00",
    "01/17/2024": "2024-01-17 00:00:00",
    "01-18-2024": "2024-01-18 00:00:00",
    "01/19/24": "2024-01-19 00:00:00",
    "12/31/99": "2099-12-31 00:00:00",
    "02/29/2024": "2024-02-29 00:00:00",
    "1582-10-10": "1582-10-10 00:00:00",
    **dict.fromkeys(
        ["02/29/2025", "04/31/2025", "25-04-2025", "1/5/2025", "0000-01-01"]
    ),
    **dict.fromkeys(
        [" 2024-01-15", "2024-01-15\n", "2024-01-15 00:00:00", "TOTAL", "", None]
    ),
}
TIMES = {
    "2025-03-09T02:30:00Z": "2025-03-09 02:30:00",
    "2025-03-09 02:30:00": "2025-03-09 02:30:00",
    "2024-12-31T22:00:00-05": "2025-01-01 03:00:00",
    "2025-01-01T02:00:00+0530": "2024-12-31 20:30:00",
    "2025-01-01T00:00:00+1800": "2024-12-31 06:00:00",
    "2024-01-15": "2024-01-15 00:00:00",
    "03-04-2025": "2025-03-04 00:00:00",
    "23-02-2017": "2017-02-23 00:00:00",
    **dict.fromkeys(
        ["2025-01-01T00:00:00+1801", "2025-01-01T00:00:00+05:30", "2024-01-"]
    ),
    **dict.fromkeys(
        ["2025-01-01T00:00:00", "2025-01-01T00:00:00.5Z", "2025-01-01 24:00:00"]
    ),
    **dict.fromkeys(
        ["2025-01-01 23:59:60", "2025/01/01", "2025-02-30", "1741487400", "", None]
    ),
}


@pytest.fixture(
    params=[("true", "Pacific/Kiritimati"), ("false", "America/Los_Angeles")]
)
def any_session(spark, request):
    config_keys = ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")
    with session_settings(spark, dict(zip(config_keys, request.param))):
        yield spark


def apply_expression(spark, expression, texts):
    return spark.createDataFrame([(text,) for text in texts], "t string").select(
        "t", expression
    )


def test_parses_counts(any_session):
    assert_same_rows(
        apply_expression(any_session, parse_count("t"), COUNTS), COUNTS.items()
    )


def test_parses_amounts(any_session):
    assert_same_rows(
        apply_expression(any_session, parse_amount("t"), AMOUNTS), AMOUNTS.items()
    )


@pytest.mark.parametrize(
    ("feed", "expected"), [(NETWORK_FEED, DATES), (CAMPAIGN_FEED, TIMES)]
)
def test_parses_timestamps(any_session, feed, expected):
    timestamp_expr = format_instant(parse_instant("t", feed.time_patterns))
    assert_same_rows(
        apply_expression(any_session, timestamp_expr, expected), expected.items()
    )


def test_rejects_unsupported_timestamp_pattern(spark):
    with pytest.raises(ValueError, match="'EEE' is not supported"):
        parse_instant("t", ["EEE yyyy"])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(" \t+-.,e0179nafi", max_size=6), min_size=150, max_size=150))
def test_number_parsing_matches_python_reference(spark, texts):
    parsed_df = apply_expression(spark, parse_count("t"), texts).withColumn(
        "amount", parse_amount("t")
    )
    assert_same_rows(
        parsed_df, [(t, by_hand.read_count(t), by_hand.read_amount(t)) for t in texts]
    )


def total(spark, amounts):
    return (
        spark.createDataFrame([(a,) for a in amounts], "a double")
        .agg(sum_money("a"))
        .first()[0]
    )


def test_sum_money_is_exact_and_order_independent(spark):
    rng = random.Random(3)
    cents = [rng.randrange(-(10**4), 10**8) for _ in range(5_000)]
    for ordering in (cents, sorted(cents)):
        assert total(spark, [amount / 100 for amount in ordering]) == sum(cents) / 100


@pytest.mark.parametrize(
    "amounts", [[1e-9, 2e-9], [1e305, 1e305], [5.0, -math.inf], [1 / 3] * 3]
)
def test_sum_money_handles_extreme_and_infinite_amounts(spark, amounts):
    assert total(spark, amounts) == pytest.approx(math.fsum(amounts), rel=1e-12, abs=0)


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts_df = spark.createDataFrame([(1.005,), (-2.675,), (math.inf,)], "a double")
    assert_same_rows(amounts_df.select(to_cents("a")), [(1.01,), (-2.68,), (math.inf,)])


def test_trigrams_use_code_points_after_normalization(spark):
    [(_, actual)] = apply_expression(
        spark, trigrams(normalize_name("t")), [" A\t\n\U0001f600É "]
    ).collect()
    assert actual == ["a \U0001f600", " \U0001f600É"]


def test_hash_columns_distinguishes_null_positions(spark):
    df = spark.createDataFrame(
        [("x", None), (None, "x"), ("", "x")], "a string, b string"
    )
    assert df.select(hash_columns(["a", "b"])).distinct().count() == 3
