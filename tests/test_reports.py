"""Tests for reports against hand-computed results. All test data is synthetic."""

from datetime import date

import pytest

from tallywind.fleet import queries as fleet
from tallywind.fleet import tickets
from tallywind.learning import queries as learning
from tallywind.product import queries as product
from tallywind.reporting import queries as reporting
from tallywind.revenue import queries as revenue
from tallywind.warehouse import queries as warehouse
from tests.feeds import at, write_feeds
from tests.support import collect_sorted_rows

LOADED_AT = at("2026-02-01")


@pytest.fixture
def run(spark, tmp_path_factory):
    return lambda query, **feeds: collect_sorted_rows(
        query(spark, write_feeds(tmp_path_factory.mktemp("in"), feeds))
    )


def make_user_rows(*signups):
    return [(user, at(day), None, "organic") for user, day in signups]


def events(*rows):
    return [("E", user, event_type, at(ts), LOADED_AT) for user, event_type, ts in rows]


def make_subscription_rows(*rows):
    return [
        (f"S{index}", user, plan, at(start), end and at(end), "monthly", price)
        for index, (user, plan, start, end, price) in enumerate(rows)
    ]


def make_telemetry_rows(*rows):
    return [
        ("A1", at(f"2026-01-01 {hour:02}:00"), status, wind_speed, LOADED_AT)
        for hour, status, wind_speed in rows
    ]


def test_funnel_counts_only_ordered_steps_within_conversion_window(run):
    event_rows = events(
        ("U1", "login", "2026-01-01"),
        ("U1", "view_dashboard", "2026-01-02"),
        ("U1", "create_alert", "2026-01-14 23:59"),
        ("U2", "view_dashboard", "2026-01-02"),
        ("U2", "login", "2026-01-03"),
        ("U3", "login", "2026-01-15"),
    )
    signups = make_user_rows(*((user, "2026-01-01") for user in ("U1", "U2", "U3")))
    assert run(product.signup_funnel, users=signups, events=event_rows) == [
        (date(2026, 1, 1), "organic", 3, 2, 1, 1)
    ]


def test_lifetime_value_is_averaged_over_all_signups(run):
    signups = make_user_rows(("U1", "2025-11-05"), ("U2", "2025-11-20"))
    subscriptions = make_subscription_rows(("U1", "pro", "2025-12-10", None, 50))
    actual = run(
        revenue.lifetime_value_by_channel, users=signups, subscriptions=subscriptions
    )
    assert [row[2:] for row in actual] == [(0, 2, 0, 0), (1, 2, 50, 25), (2, 2, 50, 50)]


def test_monthly_movements_reconcile_opening_and_closing_mrr(run):
    subscriptions = make_subscription_rows(
        ("U1", "basic", "2025-10-10", "2025-11-10", 20),
        ("U1", "pro", "2025-11-10", "2025-12-10", 50),
        ("U1", "basic", "2025-12-10", None, 15),
        ("U2", "basic", "2025-10-15", "2025-11-15", 7),
        ("U2", "basic", "2026-01-15", None, 9),
    )
    # Columns: opening, new, reactivated, expansion, contraction, churned, closing.
    assert [
        row[1:]
        for row in run(revenue.mrr_movements_monthly, subscriptions=subscriptions)
    ] == [
        (0, 27, 0, 0, 0, 0, 27),
        (27, 0, 0, 30, 0, 7, 50),
        (50, 0, 0, 0, 35, 0, 15),
        (15, 0, 9, 0, 0, 0, 24),
    ]


def test_usage_is_attributed_to_most_recently_started_active_plan(run):
    subscriptions = make_subscription_rows(
        ("U1", "basic", "2026-01-02", None, 20),
        ("U1", "pro", "2026-01-10", "2026-01-12", 50),
    )
    logins = events(
        *(("U1", "login", f"2026-01-{day:02}") for day in (1, 2, 10, 11, 11, 12))
    )
    actual = run(product.usage_by_plan, subscriptions=subscriptions, events=logins)
    assert [row[1:] for row in actual] == [("basic", 2, 1), ("pro", 3, 1), (None, 1, 1)]


def test_lost_generation_depends_on_wind_speed_during_downtime(run):
    readings = make_telemetry_rows(
        (0, "up", 12.0), (1, "down", 20.0), (2, "down", 2.0), (3, "up", 30.0)
    )
    assets = [("A1", "turbine", "channel", None, 1000)]
    assert run(fleet.lost_generation_daily, telemetry=readings, assets=assets) == [
        (date(2026, 1, 1), "channel", 2000, 1000, 0.5)
    ]


def test_missing_wind_is_interpolated_only_across_short_gaps(run):
    wind_speeds = [
        (0, 4.0),
        (0, 6.0),
        (1, None),
        (3, -999.0),
        (4, 9.0),
        (5, None),
        (12, 1.0),
    ]
    actual = run(
        fleet.fill_missing_wind,
        telemetry=make_telemetry_rows(*((h, "up", w) for h, w in wind_speeds)),
    )
    assert [(ts.hour, wind_speed, origin) for _, ts, wind_speed, origin in actual] == [
        (0, 5, "measured"),
        (1, 6, "interpolated"),
        (3, 8, "interpolated"),
        (4, 9, "measured"),
        (5, None, "missing"),
        (12, 1, "measured"),
    ]


def make_ticket_row(incident_id, start, end):
    return incident_id, "A1", at(start), at(end), 1, "low", "network", LOADED_AT


def test_adjacent_incidents_are_not_counted_as_concurrent(run):
    incidents = [
        make_ticket_row("I1", "2026-01-01 08:00", "2026-01-01 10:00"),
        make_ticket_row("I2", "2026-01-01 10:00", "2026-01-02 01:00"),
        make_ticket_row("I3", "2026-01-01 11:30", "2026-01-01 12:00"),
    ]
    assets = [("A1", "turbine", "channel", None, 1)]
    assert run(fleet.peak_open_incidents, incidents=incidents, assets=assets) == [
        ("channel", date(2026, 1, 1), 2, at("2026-01-01 11:30")),
        ("channel", date(2026, 1, 2), 1, at("2026-01-02")),
    ]


def test_outages_match_tickets_without_row_explosion_from_far_future_end(
    run, monkeypatch
):
    original_split = tickets.split_at_midnight
    row_counts = []

    def split_spy(intervals_df):
        row_counts.append(original_split(intervals_df).count())
        return original_split(intervals_df)

    monkeypatch.setattr(tickets, "split_at_midnight", split_spy)
    down_readings = make_telemetry_rows(
        (1, "down", None), (5, "down", None), (6, "down", None)
    )
    incidents = [
        make_ticket_row("I1", "2026-01-01 05:30", "9999-01-01"),
        make_ticket_row("I2", "2025-06-01", "2025-06-02"),
    ]
    assert run(
        fleet.reconcile_outages, telemetry=down_readings, incidents=incidents
    ) == [
        ("A1", at("2026-01-01 01:00"), at("2026-01-01 02:00"), None, "unreported", 0),
        ("A1", at("2026-01-01 05:00"), at("2026-01-01 07:00"), "I1", "matched", 1.5),
        ("A1", None, None, "I2", "unconfirmed", 0),
    ]
    assert row_counts == [2, 1]


def test_adjustments_exclude_usage_end_subscriptions_and_force_downtime(run):
    actual = run(
        reporting.adjusted_metrics,
        subscriptions=make_subscription_rows(
            ("U1", "pro", "2025-12-31", "2026-01-02", 50)
        ),
        events=events(("U1", "login", "2026-01-01"), ("U2", "login", "2026-01-01")),
        telemetry=make_telemetry_rows((0, "up", None), (1, "down", None)),
        adjustments=[
            (1, "U1", "S0", "A1", at("2026-01-01 18:00")),
            (2, "U2", None, None, None),
        ],
    )
    assert actual == [
        (date(2025, 12, 31), "mrr_gbp", 50, 50),
        (date(2026, 1, 1), "dau", 2, 1),
        (date(2026, 1, 1), "mrr_gbp", 50, 0),
        (date(2026, 1, 1), "uptime_pct", 0.5, 0),
    ]


def test_retention_cohorts_deduplicate_users(run):
    signups = make_user_rows(
        *((user, "2025-12-01") for user in ("U1", "U1", "U2", None))
    )
    logins = events(("U1", "login", "2025-12-08"))
    assert run(warehouse.mart_retention_cohorts, users=signups, events=logins) == [
        (date(2025, 12, 1), 2, 1, 0, 0.5, 0)
    ]


def test_dau_forecast_trains_on_full_history(run):
    recent_logins = [("U1", "login", f"2025-12-{day:02}") for day in range(1, 32)]
    with_history = run(
        learning.forecast_dau,
        events=events(*recent_logins, ("U2", "login", "2024-01-01")),
    )
    assert with_history[0][1] != pytest.approx(
        run(learning.forecast_dau, events=events(*recent_logins))[0][1]
    )


@pytest.mark.parametrize(
    "query",
    [
        reporting.recent_dau,
        reporting.region_uptime_trend,
        warehouse.fct_mrr_daily,
        warehouse.mart_worst_assets_daily,
        warehouse.mart_retention_cohorts,
        warehouse.mart_revenue_summary_monthly,
    ],
)
def test_time_series_are_sorted_by_date_then_uptime(spark, sample_dir, query):
    sort_keys = [
        (row[0], row.asDict().get("uptime_pct", 0))
        for row in query(spark, sample_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)
