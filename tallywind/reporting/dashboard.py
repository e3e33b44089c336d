"""Queries for the dashboard panels."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.operators.joins import union_all
from tallywind.operators.ordering import sort_small_report
from tallywind.reporting.metrics import query_metrics
from tallywind.warehouse.catalog import REVENUE_MEASURES

DASHBOARD_MODELS = (
    "mart_revenue_summary_monthly",
    "fct_usage_daily",
    "dim_asset",
    "mart_uptime_region_daily",
)
MIN_DAYS_BACK = 7
DEFAULT_DAYS_BACK = 60
MAX_DAYS_BACK = 180


def validate_days_back(days_back: int) -> None:
    """Raise ``ValueError`` if the lookback window is outside the supported range."""
    if not MIN_DAYS_BACK <= days_back <= MAX_DAYS_BACK:
        raise ValueError(
            f"days_back must be {MIN_DAYS_BACK} to {MAX_DAYS_BACK}, not {days_back}"
        )


def monthly_revenue(revenue_mart: DataFrame) -> DataFrame:
    """Return the revenue summary sorted by month."""
    return sort_small_report(
        revenue_mart.select("month_start", *REVENUE_MEASURES), "month_start"
    )


def recent_dau(
    usage: DataFrame, as_of: date, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Return daily active users from ``days_back`` days before ``as_of``, with no upper bound."""
    recent_usage = usage.filter(F.col("date_day") >= as_of - timedelta(days=days_back))
    dau = query_metrics({"fct_usage_daily": recent_usage}, ["dau"], "day")
    return sort_small_report(
        dau.withColumnRenamed("metric_time", "date_day"), "date_day"
    )


def list_regions(assets: DataFrame) -> DataFrame:
    """Return the distinct regions in ascending order, nulls last."""
    return assets.select("region").distinct().orderBy(F.asc_nulls_last("region"))


def region_uptime_trend(
    region_mart: DataFrame, region: str | None, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Return a region's uptime, looking back ``days_back`` days from the latest date of any region.

    There is one row per date and asset type, so dates repeat.
    """
    max_date = region_mart.filter("region IS NOT NULL").agg(F.max("date_day")).scalar()
    in_window = F.datediff(max_date, "date_day").between(0, days_back)
    region_uptime = region_mart.filter((F.col("region") == F.lit(region)) & in_window)
    return uptime_series(region_uptime)


def uptime_series(region_mart: DataFrame) -> DataFrame:
    """Select date and average uptime from regional mart rows, sorted by date and asset type."""
    sorted_mart = sort_small_report(region_mart, "date_day", "asset_type")
    return sorted_mart.select("date_day", "avg_uptime_pct")


def default_region(assets: DataFrame) -> str | None:
    """Return the first region in sort order, used as the uptime panel's default."""
    return assets.agg(F.min("region")).first()[0]


def load_panels(
    tables: Mapping[str, DataFrame],
    as_of: date,
    days_back: int = DEFAULT_DAYS_BACK,
    region: str | None = None,
) -> DataFrame:
    """Return the data for all panels in long format: ``panel, region, date_day, value``.

    The uptime panel is filtered to ``region``, which defaults to the first in sort order.
    """
    validate_days_back(days_back)
    assets = tables["dim_asset"]
    if region is None:
        region = default_region(assets)
    revenue = tables["mart_revenue_summary_monthly"].unpivot(
        F.col("month_start").alias("date_day"),
        [F.col(name).cast("double").alias(name) for name in REVENUE_MEASURES],
        "panel",
        "value",
    )
    dau = recent_dau(tables["fct_usage_daily"], as_of, days_back)
    uptime = region_uptime_trend(tables["mart_uptime_region_daily"], region, days_back)
    panels = [
        revenue,
        dau.selectExpr("'dau' AS panel", "date_day", "double(dau) AS value"),
        list_regions(assets).selectExpr("'regions' AS panel", "region"),
        uptime.selectExpr(
            "'uptime' AS panel", "date_day", "avg_uptime_pct AS value"
        ).withColumn("region", F.lit(region)),
    ]
    return union_all(panels).select("panel", "region", "date_day", "value")
