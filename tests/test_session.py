"""Test that the caller's Spark session config is restored after temporary overrides."""

import pytest

from adtally.session import run_concurrently, session_settings

CONFIG_KEY = "spark.sql.files.openCostInBytes"


def test_overlapping_contexts_can_exit_in_any_order(spark):
    first, second = (
        session_settings(spark, {CONFIG_KEY: value}) for value in ("1", "2")
    )
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(CONFIG_KEY) == "2"
    second.__exit__(None, None, None)
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_settings_are_restored_after_failure(spark):
    timezone_key = "spark.sql.session.timeZone"
    original_timezone = spark.conf.get(timezone_key)
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, {timezone_key: "Asia/Tokyo"}
    ):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
    assert spark.conf.get(timezone_key) == original_timezone
