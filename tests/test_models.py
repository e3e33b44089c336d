"""Tests for warehouse models, metrics and dashboard panels against hand-computed results."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallywind.fleet.outages import classify_incidents, detect_outages
from tallywind.reporting.dashboard import list_regions, load_panels
from tallywind.reporting.metrics import query_metrics
from tallywind.sources.tables import create_small_df
from tallywind.warehouse import dimensions, facts, marts, staging
from tests.feeds import at
from tests.support import create_staged_df, collect_sorted_rows


def make_january_timestamp(day, hour=0):
    return day and at("2024-12-31") + timedelta(days=day, hours=hour)


def create_subscriptions_df(spark, *rows):
    return create_staged_df(
        spark,
        "subscriptions",
        [
            (
                f"S{index}",
                user,
                "pro",
                make_january_timestamp(start),
                make_january_timestamp(end),
                billing,
                price,
            )
            for index, (user, billing, price, start, end) in enumerate(rows)
        ],
    )


def collect_rows_by_day_of_month(df):
    return sorted((day.day, *rest) for day, *rest in collect_sorted_rows(df))


@pytest.fixture(scope="module")
def mrr(spark):
    subscriptions_df = create_subscriptions_df(
        spark,
        ("U1", "monthly", 19, 1, 3),
        ("U1", "annual", 120, 2, 4),
        ("U2", "none", 0, 5, 6),
        ("U3", "monthly", 49, 6, None),
        ("U4", "monthly", 19, 6, 8),
        ("U5", "monthly", 49, 8, None),
    )
    return facts.fct_mrr_daily(subscriptions_df)


@pytest.fixture(scope="module")
def telemetry(spark):
    readings = [("A1", 22, "up"), ("A1", 28, None), ("A2", 0, "up")]
    readings += [("A1", hour, "DOWN") for hour in (23, 24, 25, 27)]
    rows = [
        (asset, make_january_timestamp(1, hour), status, None, None)
        for asset, hour, status in readings
    ]
    return create_staged_df(spark, "telemetry", rows)


@pytest.fixture(scope="module")
def assets(spark):
    return create_staged_df(
        spark,
        "assets",
        [(asset_id, "turbine", "channel", None, 5) for asset_id in ("A1", "A2")],
    )


def test_mrr_sums_overlaps_counts_distinct_users_and_stops_at_latest_end_date(mrr):
    expected = [(1, 19, 1), (2, 29, 1), (3, 10, 1), (5, 0, 0), (6, 68, 2), (7, 68, 2)]
    assert collect_rows_by_day_of_month(mrr) == expected


def test_monthly_summary_excludes_missing_days_from_averages(mrr):
    (row,) = collect_sorted_rows(marts.mart_revenue_summary_monthly(mrr))
    assert row == (
        date(2025, 1, 1),
        pytest.approx(194 / 6),
        68,
        pytest.approx(7 / 6),
        2,
    )


def test_mrr_metric_sums_daily_snapshots(mrr):
    monthly_df = query_metrics({"fct_mrr_daily": mrr}, ["mrr_gbp"], "month")
    assert collect_sorted_rows(monthly_df) == [(date(2025, 1, 1), 194)]


def test_mrr_stops_before_as_of_date_when_all_subscriptions_are_open(spark):
    subscriptions_df = create_subscriptions_df(
        spark, ("U1", "monthly", 5, 1, None), ("U2", "monthly", 5, 3, None)
    )
    daily_df = facts.fct_mrr_daily(subscriptions_df, as_of=date(2025, 1, 3))
    assert collect_rows_by_day_of_month(daily_df) == [(1, 5, 1), (2, 5, 1)]


def test_mrr_is_null_without_price_and_month_end_ignores_nulls(spark):
    subscriptions_df = create_subscriptions_df(
        spark, (None, "monthly", 5, 1, 2), ("U1", "monthly", None, 1, 3)
    )
    daily_df = facts.fct_mrr_daily(subscriptions_df)
    assert collect_rows_by_day_of_month(daily_df) == [(1, 5, 0), (2, None, 0)]
    assert collect_rows_by_day_of_month(
        marts.mart_revenue_summary_monthly(daily_df)
    ) == [(1, 5, 5, 0, 0)]


def test_retention_window_bounds_are_inclusive(spark):
    offsets = {
        "U1": (6, 14),
        "U2": (7, 13),
        "U3": (13, 30),
        "U4": (29, 36),
        "U5": (37,),
        "U6": (),
    }
    users_df = create_staged_df(
        spark,
        "users",
        [(user, make_january_timestamp(1, 23), None, None) for user in offsets],
    )
    events = [
        ("E", user, "login", make_january_timestamp(1 + n), None)
        for user in offsets
        for n in offsets[user]
    ]
    usage_df = facts.fct_usage_daily(create_staged_df(spark, "events", events))
    cohorts_df = marts.mart_retention_cohorts(users_df, usage_df)
    assert collect_rows_by_day_of_month(cohorts_df) == [(1, 6, 2, 2, 1 / 3, 1 / 3)]


def test_uptime_counts_non_up_status_as_down_and_ignores_missing_hours(telemetry):
    daily_df = facts.fct_asset_uptime_daily(facts.fct_asset_uptime_hourly(telemetry))
    first_asset_df = daily_df.filter("asset_id = 'A1'").drop("asset_id")
    assert collect_rows_by_day_of_month(first_asset_df) == [
        (1, 0.5, 1, 2),
        (2, 0.0, 4, 4),
    ]


def test_regional_uptime_weights_assets_equally(telemetry, assets):
    daily_df = facts.fct_asset_uptime_daily(facts.fct_asset_uptime_hourly(telemetry))
    regional_df = marts.mart_uptime_region_daily(daily_df, assets).select(
        "date_day", "avg_uptime_pct"
    )
    assert collect_rows_by_day_of_month(regional_df) == [(1, 0.75), (2, 0.0)]


def test_outages_split_at_missing_hours_but_not_at_midnight(telemetry, assets):
    incidents_df = classify_incidents(detect_outages(telemetry), F.lit("weather"))
    assert collect_sorted_rows(incidents_df) == [
        (
            "I00000001",
            "A1",
            make_january_timestamp(1, 23),
            make_january_timestamp(2, 2),
            3,
            "medium",
            "weather",
        ),
        (
            "I00000002",
            "A1",
            make_january_timestamp(2, 3),
            make_january_timestamp(2, 4),
            1,
            "low",
            "weather",
        ),
    ]
    mttr_df = marts.mart_mttr_region_daily(incidents_df, assets).drop(
        "region", "asset_type"
    )
    assert collect_rows_by_day_of_month(mttr_df) == [(1, 3, 1, 2, 50), (2, 1, 1, 2, 50)]


def test_only_space_separators_are_trimmed_from_event_types(spark):
    event_types = [" LOGIN ", " Öffnen ", "login\t", "NONE", "NaN", "null", " ", None]
    events_df = create_staged_df(
        spark,
        "events",
        [("E", None, event_type, None, None) for event_type in event_types],
    )
    cleaned_df = staging.stg_events(events_df).select("event_type")
    assert collect_sorted_rows(cleaned_df) == [("login",), ("login\t",), ("öffnen",)]


def test_worst_assets_ranking_breaks_ties_by_id(spark):
    ids = [f"A{index:02}" for index in range(12)]
    assets_df = create_staged_df(
        spark, "assets", [(asset, None, None, None, None) for asset in ids]
    )
    readings_df = create_staged_df(
        spark,
        "telemetry",
        [(asset, make_january_timestamp(1), "up", 1.0, None) for asset in ids],
    )
    daily_df = facts.fct_asset_uptime_daily(facts.fct_asset_uptime_hourly(readings_df))
    assert [
        row[1]
        for row in collect_sorted_rows(
            marts.mart_worst_assets_daily(daily_df, assets_df)
        )
    ] == ids[:10]


def test_time_spine_spans_all_fact_tables(spark):
    fact_rows = [[(date(2025, 1, 1),), (None,)], [(date(2025, 1, 4),)], []]
    spine_df = dimensions.dim_time_spine(
        *(create_small_df(spark, rows, "date_day date") for rows in fact_rows)
    )
    assert collect_rows_by_day_of_month(spine_df) == [(1,), (2,), (3,), (4,)]


def test_active_users_are_counted_once_per_period(spark):
    events = [
        ("E", user, "login", make_january_timestamp(n), None)
        for user, n in [("1", 6), ("1", 7), ("2", 7)]
    ]
    models = {
        "fct_usage_daily": facts.fct_usage_daily(
            create_staged_df(spark, "events", events)
        )
    }
    assert collect_rows_by_day_of_month(query_metrics(models, ["dau"], "day")) == [
        (6, 1),
        (7, 2),
    ]
    assert collect_rows_by_day_of_month(query_metrics(models, ["dau"], "week")) == [
        (6, 2)
    ]
    per_user_df = query_metrics(models, ["dau"], "week", by=["user"])
    assert collect_rows_by_day_of_month(per_user_df) == [(6, "1", 1), (6, "2", 1)]


@pytest.mark.parametrize(
    ("metrics", "grain", "by", "message"),
    [
        (["arr"], "day", [], "unknown metric"),
        (["dau"], "hour", [], "unknown grain"),
        (["dau"], "day", ["country"], "cannot be sliced"),
        (["dau", "uptime_pct"], "day", ["user"], "cannot be sliced"),
        ([], "day", [], "at least one"),
    ],
)
def test_query_metrics_rejects_invalid_requests(spark, metrics, grain, by, message):
    with pytest.raises(ValueError, match=message):
        query_metrics({}, metrics, grain, by)


def test_regions_are_sorted_with_nulls_last(spark):
    regions_df = create_small_df(
        spark, [("b",), (None,), ("a",), ("b",)], "region string"
    )
    assert [row.region for row in list_regions(regions_df).collect()] == [
        "a",
        "b",
        None,
    ]


@pytest.mark.parametrize("days_back", [6, 181])
def test_dashboard_rejects_out_of_range_lookback(days_back):
    with pytest.raises(ValueError, match="days_back"):
        load_panels({}, date(2025, 1, 1), days_back)
