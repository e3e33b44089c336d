"""Tests for the physical plan properties that let queries scale to large, skewed data."""

import re
import sys

import pytest

from tallywind.fleet import queries as fleet
from tallywind.product import queries as product
from tallywind.quality import queries as quality
from tallywind.reporting import queries as reporting
from tallywind.revenue import queries as revenue
from tallywind.warehouse import queries as warehouse
from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def uncut_plans(monkeypatch):
    """Disable materialization to scratch tables so that plans show the full lineage."""
    for name, module in list(sys.modules.items()):
        if name.startswith("tallywind.") and hasattr(module, "materialize"):
            monkeypatch.setattr(module, "materialize", lambda df: df)


def get_scan_ancestors(df):
    """Yield the ancestor operator names of each file scan in the plan, nearest first."""
    ancestors = []
    for line in get_physical_plan(df).splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        ancestors = [entry for entry in ancestors if entry[0] < depth]
        if operator.startswith("FileScan"):
            yield [name for _, name in reversed(ancestors)]
        ancestors.append((depth, re.match(r"\w*", operator)[0]))


@pytest.mark.parametrize(
    "query",
    [
        warehouse.fct_mrr_daily,
        reporting.query_metrics,
        revenue.paying_spells,
        revenue.mrr_movements_monthly,
        revenue.subscription_survival,
        product.user_sessions,
        product.rolling_active_users,
        product.usage_by_plan,
        fleet.asset_reliability_scorecard,
        fleet.asset_hour_grid,
        fleet.telemetry_completeness,
        fleet.wind_anomalies,
        fleet.fill_missing_wind,
        fleet.reconcile_outages,
        fleet.incident_cause_totals,
        fleet.incident_downtime_daily,
        fleet.peak_open_incidents,
        quality.feed_lateness,
    ],
)
def test_plan_aggregates_before_windows_and_avoids_cross_joins(
    strict_spark, clean_dir, query
):
    df = query(strict_spark, clean_dir)
    assert not re.search("Cartesian|NestedLoop|Python|Broadcast", get_physical_plan(df))
    scan_ancestors = list(get_scan_ancestors(df))
    assert scan_ancestors
    for ancestors in scan_ancestors:
        pre_window_ops = (
            ancestors[: ancestors.index("Window")]
            if "Window" in ancestors
            else ["Aggregate"]
        )
        assert any(name.endswith("Aggregate") for name in pre_window_ops)


def test_worst_assets_applies_top_ten_limit_before_shuffle(spark, clean_dir):
    plan = get_physical_plan(warehouse.mart_worst_assets_daily(spark, clean_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)
    assert plan.rindex("WindowGroupLimit") < plan.index("HashAggregate")


def test_unused_columns_are_pruned(spark, clean_dir):
    plan = get_physical_plan(warehouse.fct_asset_uptime_daily(spark, clean_dir))
    assert "ReadSchema: struct<asset_id:string,ts:timestamp_ntz,status:string>" in plan
    assert "PushedFilters: [IsNotNull(asset_id), IsNotNull(ts)]" in plan


def test_recent_dau_pushes_down_event_time_filter(spark, clean_dir):
    plan = get_physical_plan(reporting.recent_dau(spark, clean_dir))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(event_ts", plan)
