"""Metric, dashboard and SQL queries over a directory of source feeds."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.defaults import AS_OF
from tallywind.functions.times import GRAINS, timestamp_literal
from tallywind.operators.joins import union_all
from tallywind.operators.ordering import sort_small_report
from tallywind.reporting import adhoc, dashboard
from tallywind.reporting import metrics as metric_layer
from tallywind.reporting.dashboard import DASHBOARD_MODELS, DEFAULT_DAYS_BACK
from tallywind.sources.feeds import read_feed
from tallywind.sources.scratch import scratch_folder
from tallywind.sources.tables import write_tables
from tallywind.warehouse.adjustments import end_periods, force_downtime, void_usage
from tallywind.warehouse.catalog import Models, open_models
from tallywind.warehouse.facts import (
    activity,
    calendar_end,
    fct_asset_uptime_daily,
    fct_usage_daily,
    revenue_by_day,
)
from tallywind.warehouse.marts import mart_uptime_region_daily


def query_metrics(
    spark: SparkSession,
    source_dir: str,
    metrics: Sequence[str] = tuple(metric_layer.METRICS),
    grains: Sequence[str] = GRAINS,
    by: Sequence[str] = (),
    as_of: date = AS_OF,
) -> DataFrame:
    """Query metrics across time grains, defaulting to MRR, active users and uptime at all grains."""
    models = open_models(spark, source_dir, as_of)
    return metric_layer.metrics_at_grains(models, metrics, grains, by)


def metric_mrr_gbp(
    spark: SparkSession, source_dir: str, grain: str = "day", as_of: date = AS_OF
) -> DataFrame:
    """Return the MRR metric at the given grain (daily by default)."""
    return metric_layer.query_metrics(
        open_models(spark, source_dir, as_of), ["mrr_gbp"], grain
    )


def metric_dau(
    spark: SparkSession, source_dir: str, grain: str = "day", by: Sequence[str] = ()
) -> DataFrame:
    """Return the active-user metric at the given grain (daily by default)."""
    usage = activity(open_models(spark, source_dir)["stg_events"])
    return metric_layer.query_metrics({"fct_usage_daily": usage}, ["dau"], grain, by)


def metric_uptime_pct(
    spark: SparkSession, source_dir: str, grain: str = "week", by: Sequence[str] = ()
) -> DataFrame:
    """Return the uptime metric at the given grain (weekly by default)."""
    return metric_layer.query_metrics(
        open_models(spark, source_dir), ["uptime_pct"], grain, by
    )


def metric_mrr_monthly(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the MRR metric by month, computed as the sum of daily snapshots."""
    return metric_mrr_gbp(spark, source_dir, "month", as_of)


def metric_active_users_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly active users, grouped by the ``is_active`` dimension."""
    return metric_dau(spark, source_dir, "week", ["is_active"])


def metric_uptime_weekly_by_asset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return weekly uptime per asset."""
    return metric_uptime_pct(spark, source_dir, "week", ["asset"])


def adjusted_metrics(
    spark: SparkSession, source_dir: str, grain: str = "day", as_of: date = AS_OF
) -> DataFrame:
    """Compare each metric before and after back-office adjustments.

    An adjustment voids a user's usage for a day, ends a subscription period or marks an asset as
    down for a day. Reported and adjusted revenue use the same calendar.
    """
    adjustments = read_feed(spark, source_dir, "adjustments")
    models = open_models(spark, source_dir, as_of)
    models.store_shared_facts(spark)
    periods = models["stg_subscriptions"]
    adjusted_facts = {
        "fct_mrr_daily": revenue_by_day(
            end_periods(periods, adjustments),
            [],
            periods.agg(calendar_end(as_of)).scalar(),
        ),
        "fct_usage_daily": void_usage(models["fct_usage_daily"], adjustments),
        "fct_asset_uptime_daily": force_downtime(
            models["fct_asset_uptime_daily"], adjustments
        ),
    }
    metric_versions = union_all(
        metric_layer.query_metrics(facts, [metric], grain).select(
            "metric_time",
            F.lit(metric).alias("metric"),
            F.col(metric).cast("double").alias(version),
        )
        for version, facts in {"reported": models, "adjusted": adjusted_facts}.items()
        for metric in metric_layer.METRICS
    )
    # Adjustments never add dates. If they remove all of a period's rows, its adjusted value is 0.
    comparison = metric_versions.groupBy("metric_time", "metric").agg(
        F.max("reported").alias("reported"),
        F.expr("if(count(*) = 1, 0, max(adjusted))").alias("adjusted"),
    )
    return sort_small_report(comparison, "metric_time", "metric")


def monthly_revenue(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the dashboard's revenue table sorted by month."""
    models = open_models(spark, source_dir, as_of)
    return dashboard.monthly_revenue(models["mart_revenue_summary_monthly"])


def list_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the regions available in the dashboard, in ascending order."""
    return dashboard.list_regions(open_models(spark, source_dir)["dim_asset"])


def recent_dau(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    days_back: int = DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Return daily active users starting ``days_back`` days before ``as_of``."""
    events = _recent_events(open_models(spark, source_dir), as_of, days_back)
    return dashboard.recent_dau(activity(events), as_of, days_back)


def region_uptime_trend(
    spark: SparkSession,
    source_dir: str,
    region: str = "north_sea",
    days_back: int = DEFAULT_DAYS_BACK,
) -> DataFrame:
    """Return a region's daily uptime, looking back ``days_back`` days from the latest reading."""
    mart = _recent_uptime(open_models(spark, source_dir), region, days_back)
    return dashboard.uptime_series(mart)


def refresh_dashboard(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    days_back: int = DEFAULT_DAYS_BACK,
    region: str | None = None,
) -> DataFrame:
    """Build all dashboard panels from scratch tables of the rows needed, skipping quality checks.

    To read the panels from a published warehouse, use ``published.show_dashboard``.
    """
    dashboard.validate_days_back(days_back)
    models = open_models(spark, source_dir, as_of)
    if region is None:
        region = dashboard.default_region(models["dim_asset"])
    panel_inputs = {name: models[name] for name in DASHBOARD_MODELS} | {
        "fct_usage_daily": fct_usage_daily(_recent_events(models, as_of, days_back)),
        "mart_uptime_region_daily": _recent_uptime(models, region, days_back),
    }
    tables = write_tables(spark, panel_inputs, scratch_folder(spark))
    return dashboard.load_panels(tables, as_of, days_back, region)


def warehouse_sql(
    spark: SparkSession,
    source_dir: str,
    text: str | None = None,
    parameters: Mapping[str, Any] | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Run SQL over model views built from the feeds, with values bound to ``:name`` markers.

    The default query finds assets in ``region`` with incidents lasting at least ``min_hours``.
    """
    if text is None:
        text = adhoc.LONG_INCIDENTS_BY_ASSET
        parameters = {"region": "north_sea", "min_hours": 3, **(parameters or {})}
    return adhoc.run_sql(spark, open_models(spark, source_dir, as_of), text, parameters)


def _recent_events(models: Models, as_of: date, days_back: int) -> DataFrame:
    """Return recent events, filtering directly on the timestamp for Parquet predicate pushdown."""
    cutoff_ts = timestamp_literal(as_of - timedelta(days=days_back))
    return models["stg_events"].filter(F.col("event_ts") >= cutoff_ts)


def _recent_uptime(models: Models, region: str | None, days_back: int) -> DataFrame:
    """Build one region's mart rows, looking back ``days_back`` days from the mart's latest date.

    The latest date is computed first so that the region and time filters can narrow the scan.
    """
    assets = models["dim_asset"]
    hourly = models["fct_asset_uptime_hourly"]
    last_readings = hourly.groupBy("asset_id").agg(F.max("ts").alias("ts"))
    with_region = last_readings.join(
        assets.filter("region IS NOT NULL"), "asset_id", "left_semi"
    )
    (max_date,) = with_region.agg(F.to_date(F.max("ts"))).first()
    cutoff_date = date.fromordinal(
        max((max_date or date.max).toordinal() - days_back, 1)
    )
    daily = fct_asset_uptime_daily(
        hourly.filter(F.col("ts") >= timestamp_literal(cutoff_date))
    )
    in_region = assets.filter(F.col("region") == F.lit(region))
    # Spark pushes the semi join below the aggregation if the region's assets can be broadcast.
    return mart_uptime_region_daily(
        daily.join(in_region, "asset_id", "left_semi"), in_region
    )
