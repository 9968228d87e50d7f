"""Test ties, nulls and boundary conditions in the analyses using synthetic rows and hand-computed results."""

from datetime import date, datetime, timedelta
from math import inf, nan

import pytest

from adtally.plans import analytics, campaigns, loads, quality
from tests.archives import write_archive
from tests.building import RECEIVED_AT, make_fact
from tests.comparing import assert_same_rows


def at(day: int, hour: int = 0) -> str:
    """Return a timestamp string in March 2025. March 3 is a Monday."""
    return f"{date(2025, 3, 1) + timedelta(day - 1)} {hour:02}:00:00"


def campaign(
    campaign_id="c1", time=at(1), received=RECEIVED_AT, interests=None, **fields
) -> dict:
    metrics = {key: fields.pop(key, None) for key in ("clicks", "spend")}
    return {
        "campaign_id": campaign_id,
        "vendor_timestamp": time,
        "metrics": metrics,
        "audience": {"interests": interests},
        "received_at": received,
        **fields,
    }


def make_network_record(
    network_id="n1", day="2025-03-01", received=RECEIVED_AT, **fields
) -> dict:
    return {
        "ad_network_id": network_id,
        "report_date": day,
        "received_at": received,
        **fields,
    }


@pytest.fixture
def check(spark, tmp_path):
    def assert_plan_output(plan, columns: str, expected: list[tuple], **tables):
        result_df = plan(spark, write_archive(tmp_path, **tables))
        assert_same_rows(result_df.select(*columns.split()), expected)

    return assert_plan_output


def test_rolling_window_spans_seven_calendar_days(check):
    rows = [
        make_fact(time=at(day), spend=spend)
        for day, spend in ((1, 1), (7, 2), (8, 4), (8, nan))
    ]
    check(
        analytics.rolling_campaign_spend,
        "date_str day_spend spend_7d clicks_7d spend_to_date",
        [
            ("2025-03-01", 1.0, 1.0, 1, 1.0),
            ("2025-03-07", 2.0, 3.0, 2, 3.0),
            ("2025-03-08", 4.0, 6.0, 3, 7.0),
        ],
        fact_store=[
            *rows,
            make_fact(time=None, spend=9),
            make_fact(None),
            make_fact(clicks=None, spend=9),
        ],
    )


def test_weekly_change_compares_only_consecutive_weeks(check):
    spend_by_day = {2: 0.005, 3: 2, 9: 2, 10: 6, 24: 1}
    check(
        analytics.weekly_platform_change,
        "platform week_start total_spend previous_spend spend_ratio",
        [
            (None, "2025-02-24", 0.005, None, None),
            (None, "2025-03-03", 4.0, 0.005, None),
            (None, "2025-03-10", 6.0, 4.0, 1.5),
            (None, "2025-03-24", 1.0, None, None),
        ],
        fact_store=[
            make_fact(time=at(day), spend=spend) for day, spend in spend_by_day.items()
        ],
    )


def test_cohort_is_week_of_first_row_with_non_null_clicks(check):
    activity = [("a", 3), ("a", 17), ("a", 18), ("b", 9), ("c", 10)]
    check(
        analytics.campaign_cohorts,
        "cohort_week weeks_since campaigns active_share",
        [
            ("2025-03-03", 0, 2, 1.0),
            ("2025-03-03", 2, 1, 0.5),
            ("2025-03-10", 0, 1, 1.0),
        ],
        fact_store=[
            *(make_fact(campaign_id, at(day)) for campaign_id, day in activity),
            make_fact("c", at(3), clicks=None),
        ],
    )


def test_spike_requires_over_six_median_absolute_deviations_and_fourteen_days(check):
    daily_spend = [0.9] * 5 + [1.0] * 3 + [1.1] * 4 + [1.6, 1.61]
    rows = [
        make_fact("a", at(day), spend=spend) for day, spend in enumerate(daily_spend, 1)
    ]
    check(
        analytics.daily_spend_spikes,
        "id day_spend median_spend typical_gap",
        [("a", 1.61, 1.0, 0.1)],
        fact_store=[
            *rows,
            make_fact("a", at(1), spend=inf),
            *({**row, "id": "b"} for row in rows[1:]),
        ],
    )


def test_kpi_ratios_use_totals_and_are_null_for_zero_denominator(check):
    check(
        analytics.daily_vendor_kpis,
        "date_str campaigns ctr cost_per_click cost_per_thousand cost_per_conversion",
        [
            ("2025-03-01", 1, 0.04, 0.5, 20.0, None),
            ("invalid_date", 1, None, None, None, 1.5),
        ],
        fact_store=[
            make_fact(impressions=10, clicks=3, spend=2),
            make_fact(None, impressions=90, spend=nan),
            make_fact(time=None, clicks=0, conversions=2, spend=3),
        ],
    )


def test_status_spend_share_is_null_when_vendor_has_no_spend(check):
    check(
        analytics.totals_by_status,
        "vendor status campaigns spend_share",
        [
            ("vendor_a", "on", 1, 0.75),
            ("vendor_a", None, 1, 0.25),
            ("vendor_b", None, 0, None),
        ],
        fact_store=[
            make_fact(status="on", spend=3),
            make_fact(spend=1),
            make_fact(None, vendor="vendor_b"),
        ],
    )


def test_distinguishes_null_audience_from_subtotal(check):
    check(
        analytics.totals_by_audience,
        "level region age_group campaigns total_clicks",
        [
            *((level, "N", None, 1, 1) for level in ("region_age", "region")),
            *((level, None, None, 2, 2) for level in ("region_age", "region")),
            *((level, None, None, 2, 3) for level in ("age", "all")),
        ],
        fact_store=[make_fact(region="N"), make_fact(), make_fact(vendor="vendor_b")],
    )


def test_rounded_spend_ties_are_broken_by_clicks_then_id(check):
    rows = [
        make_fact("b", spend=1.004),
        make_fact("a", spend=0.995),
        make_fact("c", spend=1, clicks=2),
    ]
    expected = [(1, "c"), (2, "a"), (3, "b")]
    check(analytics.top_campaigns_by_month, "position id", expected, fact_store=rows)
    check(
        analytics.spend_concentration,
        "position id cumulative_share",
        [(1, "a", 1 / 3), (2, "b", 2 / 3), (3, "c", 1.0)],
        fact_store=[*rows, make_fact("d", spend=0.004), make_fact("e", spend=inf)],
    )


def test_allocates_fact_across_interests_of_all_source_records(check):
    envelope = {"audience": {"interests": ["art"]}}
    check(
        analytics.spend_by_interest,
        "interest facts campaigns attributed_spend attributed_clicks",
        [("tea", 1, 1, 4.0, 1.5), ("art", 1, 1, 4.0, 1.5), (None, 1, 0, 0.0, 1.0)],
        campaign_feed=[
            campaign(clicks=3, spend=8, interests=["tea", "tea", None]),
            campaign(clicks=1, spend=99, data=envelope),
            campaign(None, clicks=1, spend=nan, interests=[]),
            campaign("no clicks", interests=["tea"]),
        ],
    )


def test_latest_row_per_breakdown_is_summed_and_allocated_by_device(check):
    later_received_at = RECEIVED_AT + timedelta(microseconds=1)
    rows = [
        make_network_record(device_type="TV, tv,,Phone", clicks="9", spend_usd="9"),
        make_network_record(
            device_type="TV, tv,,Phone",
            clicks="4",
            spend_usd="1",
            received=later_received_at,
        ),
        make_network_record(device_type=" , ", clicks="1", spend_usd="7"),
        make_network_record(device_type=" , ", clicks="1", spend_usd="NaN"),
        make_network_record(day="never", clicks="50"),
    ]
    total_columns = "breakdowns total_impressions total_clicks total_spend"
    check(
        analytics.sum_network_breakdowns,
        total_columns,
        [(2, 0, 5, 1.0)],
        network_feed=rows,
    )
    check(
        analytics.spend_by_device,
        "device rows attributed_spend attributed_clicks",
        [("tv", 1, 0.5, 2.0), ("phone", 1, 0.5, 2.0), (None, 1, 0.0, 1.0)],
        network_feed=rows,
    )


def test_recurring_status_starts_new_validity_period(check):
    observations = [
        (1, 0, "on"),
        (1, 0, "ON"),
        (1, 5, "on"),
        (1, 6, "off"),
        (2, 0, "off"),
        (3, 0, "on"),
    ]
    rows = [
        make_fact(time=at(day, hour), status=status)
        for day, hour, status in observations
    ]
    check(
        campaigns.campaign_status_history,
        "valid_from valid_to status observations",
        [
            (at(1), at(1, 6), "on", 2),
            (at(1, 6), at(3), "off", 2),
            (at(3), None, "on", 1),
        ],
        fact_store=[
            *rows,
            rows[2],
            make_fact(time=at(2, 1)),
            make_fact(time=None, status="lost"),
        ],
    )


def test_campaign_state_uses_latest_non_null_value_per_attribute(check):
    check(
        campaigns.latest_campaign_state,
        "name platform status region age_group first_seen last_seen rows",
        [("", "p", "b", "undated", None, at(1), at(2), 4)],
        fact_store=[
            make_fact(time=at(1), name="old", platform="p"),
            make_fact(time=at(2), name="", status="a"),
            make_fact(time=at(2), status="b", clicks=None),
            make_fact(time=None, platform="z", region="undated"),
        ],
    )


def test_forward_fills_nulls_from_same_or_earlier_timestamp(check):
    name_history = [
        (at(1), None),
        (at(2), "a"),
        (at(2), "b"),
        (at(2), None),
        (at(9), None),
        (None, None),
    ]
    expected_fills = [(None, 0), ("a", 0), ("b", 0), ("b", 1), ("b", 1), (None, 0)]
    check(
        campaigns.fill_missing_attributes,
        "event_timestamp name filled",
        [(time, *result) for (time, _), result in zip(name_history, expected_fills)],
        fact_store=[make_fact(time=time, name=name) for time, name in name_history],
    )


def test_alias_override_is_counted_only_when_values_differ(spark, tmp_path):
    rows = [
        campaign(spend=nan, data={"spend": "NaN"}),
        campaign(spend=1, data={"spend": "2"}),
        {**campaign(data={"spend": "3"}), "spend": "junk"},
        campaign(),
    ]
    usage_df = quality.alias_usage(spark, write_archive(tmp_path, campaign_feed=rows))
    assert_same_rows(
        usage_df.filter("column_name = 'spend'").drop("column_name"),
        [("metrics.spend", 2, 1), ("data.spend", 1, 0), ("none", 1, 0)],
    )


def test_distinguishes_exact_duplicates_from_conflicts(check):
    rows = [
        *[campaign(clicks=5, spend=nan)] * 2,
        campaign(spend=2),
        *[campaign("same", None, clicks=1, spend=nan)] * 2,
        campaign("silent", spend=4),
    ]
    check(
        quality.duplicate_conflicts,
        "id records versions min_clicks max_clicks min_spend max_spend",
        [("c1", 3, 2, 5, 5, 2.0, 2.0)],
        campaign_feed=rows,
    )
    check(
        quality.reconcile_load_stages,
        "outcome records total_clicks total_spend",
        [
            ("reported", 1, 5, 0.0),
            ("reported_undated", 1, 1, 0.0),
            ("repeat", 2, 6, 0.0),
            ("overruled", 1, 0, 2.0),
            ("no_clicks", 1, 0, 4.0),
        ],
        campaign_feed=rows,
    )


def test_ctr_check_requires_finite_rate_and_nonzero_impressions(check):
    rates = ["0.1009", "0.1011", "10%", "NaN"]
    rows = [
        make_network_record(impressions="100", clicks="10", ctr=rate) for rate in rates
    ]
    check(
        quality.check_reported_ctr,
        "ad_network_id rows checked mismatches mismatch_share",
        [("n1", 4, 2, 1, 0.5), (None, 1, 0, 0, None)],
        network_feed=[
            *rows,
            make_network_record(None, impressions="0", clicks="0", ctr="0"),
        ],
    )


def test_invalid_dates_are_reparsed_or_default_to_received_date(check):
    expected_dates = {
        " 2025-3-9 ": "2025-03-09",
        "2025-03-09T23:00:00.5-01:00": "2025-03-10",
        "1741487400": "2025-03-09",
        "09.03.2025": "2025-03-09",
    }
    unparseable = ["2025-02-30", "174148740", None]
    check(
        quality.recover_invalid_dates,
        "raw_time date_str method",
        [
            *((raw_time, day, "parsed") for raw_time, day in expected_dates.items()),
            *((raw_time, "2025-03-05", "default") for raw_time in unparseable),
        ],
        campaign_feed=[
            campaign(time=raw_time)
            for raw_time in [*expected_dates, *unparseable, at(1)]
        ],
    )


def test_ambiguous_date_stays_month_first_when_received_at_midpoint(check):
    midpoint = datetime(2025, 3, 19, 23)
    check(
        quality.resolve_ambiguous_dates,
        "received_day likely_day misfiled",
        [("2025-03-19", "2025-03-04", False), ("2025-03-20", "2025-04-03", True)],
        campaign_feed=[
            *(
                campaign(time="03-04-2025", received=midpoint + timedelta(hours=offset))
                for offset in (0, 1)
            ),
            *(
                campaign(time=raw_time)
                for raw_time in ("03-03-2025", "13-03-2025", " 03-04-2025")
            ),
        ],
    )


def test_delivery_lag_is_truncated_to_seconds_and_late_only_after_48_hours(check):
    lag_seconds = [-1, 0.9, 172_800.9, 172_801]
    rows = [
        campaign(received=datetime(2025, 3, 1) + timedelta(seconds=lag))
        for lag in lag_seconds
    ]
    check(
        quality.delivery_lag,
        "records late_records future_records median_lag p95_lag max_lag",
        [(4, 1, 1, 0, 172_801, 172_801)],
        campaign_feed=[*rows, campaign(time=None)],
    )


def test_detects_missing_days_only_between_reported_dates(check):
    rows = [
        make_fact(time=at(day), vendor="vendor_b", clicks=None)
        for day in (1, 2, 2, 4, 8)
    ]
    check(
        quality.missing_report_days,
        "gap_start gap_end missing_days",
        [("2025-03-03", "2025-03-03", 1), ("2025-03-05", "2025-03-07", 3)],
        fact_store=[
            *rows,
            make_fact(time=at(3)),
            make_fact(time=None, vendor="vendor_b"),
        ],
    )


def test_empty_strings_are_not_missing_and_null_keys_count_as_duplicates(check):
    rows = [
        make_fact("", region="", spend=0),
        *[make_fact(None, spend=nan, conversions=-1)] * 3,
    ]
    check(
        quality.data_health_by_day,
        "missing_id missing_region missing_spend negative_rows surplus_rows healthy_share",
        [(3, 3, 3, 3, 2, 0.25)],
        fact_store=rows,
    )


def test_vendor_specific_rule_takes_precedence_and_repairs_do_not_chain(check):
    rules = [
        (None, "x", "any"),
        ("vendor_a", "x", "y"),
        ("vendor_a", "x", "z"),
        (None, "y", "y"),
    ]
    check(
        quality.repair_with_rules,
        "id status repairs",
        [
            ("a", "y", 1),
            ("b", "any", 1),
            ("c", "y", 0),
            ("d", "default", 1),
            ("e", "X", 0),
        ],
        fact_store=[
            make_fact("b", status="x", vendor="vendor_b"),
            *(
                make_fact(campaign_id, status=status)
                for campaign_id, status in zip("acde", ["x", "y", None, "X"])
            ),
        ],
        repair_rules=[
            dict(
                rule_id=rule_id,
                vendor=vendor,
                column_name="status",
                bad_value=bad_value,
                new_value=new_value,
            )
            for rule_id, (vendor, bad_value, new_value) in enumerate(
                [*rules, (None, None, "default")]
            )
        ],
    )


def test_reload_preview_marks_key_unchanged_only_if_all_stored_rows_match(check):
    stored_rows = [("same", 1, nan), ("same", 1, nan), ("mixed", 1, 1), ("mixed", 2, 1)]
    stored_rows += [("lost", 1, 2), ("lost", 1, 3), ("lost", 1, nan)]
    check(
        loads.preview_reload_changes,
        "date_str added changed unchanged lost lost_spend",
        [("2025-03-01", 1, 1, 1, 1, 5.0)],
        fact_store=[
            *(
                make_fact(campaign_id, at(1), clicks=clicks, spend=spend)
                for campaign_id, clicks, spend in stored_rows
            ),
            make_fact("elsewhere", at(2)),
        ],
        campaign_feed=[
            campaign("same", clicks=1, spend=nan),
            campaign("mixed", clicks=1, spend=1),
            campaign("new"),
        ],
    )


def test_vendor_reload_preserves_other_vendors_on_same_date(check):
    check(
        loads.reload_one_vendor,
        "vendor date_str rows total_clicks reloaded",
        [
            ("vendor_a", "2025-03-01", 2, 2, False),
            ("vendor_b", "2025-03-01", 1, 7, True),
            ("vendor_b", "2025-03-02", 1, 1, False),
            ("vendor_b", "invalid_date", 1, 0, True),
        ],
        fact_store=[
            make_fact(),
            make_fact(),
            *(make_fact(time=at(day), vendor="vendor_b") for day in (1, 2)),
        ],
        network_feed=[
            make_network_record(clicks="7"),
            make_network_record(clicks="3"),
            make_network_record(day=None),
        ],
    )
