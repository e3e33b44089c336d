"""Tests for scan counts and predicate pushdown in expensive jobs, with broadcast joins disabled."""

import re

import pytest

from tallywind.fleet import queries as fleet
from tallywind.plans.build import quality_report
from tallywind.plans.comparison import compare_builds
from tallywind.product import queries as product
from tallywind.reporting import queries as reporting
from tallywind.warehouse import queries as warehouse
from tests.feeds import at, make_valid_feeds, write_feeds
from tests.support import find_executed_nodes, get_physical_plan, capture_executed_plans


def capture_feed_scans(spark, query, source_dir, feed):
    plans = capture_executed_plans(spark, lambda: query(spark, source_dir).collect())
    return [
        scan
        for scan in find_executed_nodes(plans, "Scan parquet")
        if f"raw_{feed}" in scan
    ]


@pytest.mark.parametrize(
    ("query", "feed", "count"),
    [
        (quality_report, "events", 2),
        (quality_report, "telemetry", 2),
        (fleet.wind_anomalies, "telemetry", 2),
        (fleet.fill_missing_wind, "telemetry", 2),
        (fleet.expected_wind, "telemetry", 1),
        (fleet.approx_wind_quantiles, "telemetry", 1),
        (product.signup_funnel, "events", 1),
        (warehouse.dim_time_spine, "subscriptions", 1),
    ],
)
def test_large_feed_is_scanned_at_most_twice(strict_spark, odd_dir, query, feed, count):
    assert len(capture_feed_scans(strict_spark, query, odd_dir, feed)) == count


def test_compare_builds_avoids_redundant_scans(strict_spark, tmp_path):
    feeds = make_valid_feeds()
    late_ts = at("2026-02-01")
    feeds["events"].append(("E4", "U1", "login", late_ts, late_ts))
    feeds["telemetry"].append(("A1", late_ts, "down", 9.0, late_ts))
    source_dir = write_feeds(tmp_path, feeds)
    plans = capture_executed_plans(
        strict_spark, lambda: compare_builds(strict_spark, source_dir)
    )
    scans = list(find_executed_nodes(plans, "Scan parquet"))
    for feed, ts_col in (("events", "event_ts"), ("telemetry", "ts")):
        feed_scans = [scan for scan in scans if f"raw_{feed}" in scan]
        assert len(feed_scans) == 6
        assert sum(f"GreaterThanOrEqual({ts_col}," in scan for scan in feed_scans) == 3
    assert sum("raw_subscriptions" in scan for scan in scans) <= 4


@pytest.mark.parametrize(
    ("query", "feed", "payload", "time"),
    [
        (reporting.region_uptime_trend, "telemetry", "status", "ts"),
        (reporting.refresh_dashboard, "telemetry", "status", "ts"),
        (reporting.refresh_dashboard, "events", "user_id", "event_ts"),
    ],
)
def test_dashboard_panels_push_down_date_filter(
    strict_spark, odd_dir, query, feed, payload, time
):
    (scan,) = (
        scan
        for scan in capture_feed_scans(strict_spark, query, odd_dir, feed)
        if payload in scan
    )
    assert re.search(rf"PushedFilters: \[[^]]*GreaterThanOrEqual\({time},", scan)


def test_time_spine_plan_has_no_window_operator(spark, clean_dir):
    assert "Window" not in get_physical_plan(warehouse.dim_time_spine(spark, clean_dir))
