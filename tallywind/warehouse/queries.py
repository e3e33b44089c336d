"""Query each warehouse model directly from a feed directory, without validation or persistence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.defaults import AS_OF
from tallywind.operators.ordering import sort_small_report
from tallywind.warehouse import dimensions, facts
from tallywind.warehouse.catalog import open_models


def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return users with an uppercase country and a lowercase signup channel."""
    return open_models(spark, source_dir)["stg_users"]


def stg_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return subscription periods with lowercase labels, calendar dates and integer GBP prices."""
    return open_models(spark, source_dir)["stg_subscriptions"]


def stg_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product events with a non-null ID and a usable, normalized event type."""
    return open_models(spark, source_dir)["stg_events"]


def stg_assets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return registered assets with lowercase labels and their installation date."""
    return open_models(spark, source_dir)["stg_assets"]


def stg_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return readings that have an asset ID and timestamp, with the status lowercased."""
    return open_models(spark, source_dir)["stg_telemetry"]


def stg_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all closed versions of each incident ticket, with lowercase labels."""
    return open_models(spark, source_dir)["stg_incidents"]


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the user dimension, with one row per account."""
    return open_models(spark, source_dir)["dim_user"]


def dim_asset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the asset dimension, with one row per registered asset."""
    return open_models(spark, source_dir)["dim_asset"]


def dim_time_spine(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a continuous date spine covering the revenue, usage and uptime facts."""
    models = open_models(spark, source_dir, as_of)
    # Only the min and max dates are needed, so skip the daily fact aggregations.
    return dimensions.dim_time_spine(
        facts.revenue_span(models["stg_subscriptions"], as_of),
        facts.activity(models["stg_events"]),
        models["stg_telemetry"].selectExpr("to_date(ts) AS date_day"),
    )


def fct_asset_uptime_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each reading with its ``is_up`` flag, the basis for all uptime metrics."""
    return open_models(spark, source_dir)["fct_asset_uptime_hourly"]


def fct_asset_uptime_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return uptime, downtime and reported hours per asset and day."""
    return open_models(spark, source_dir)["fct_asset_uptime_daily"]


def fct_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all closed ticket versions, with durations as reported by the source."""
    return open_models(spark, source_dir)["fct_incidents"]


def fct_usage_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return event counts per user and active day."""
    return open_models(spark, source_dir)["fct_usage_daily"]


def fct_mrr_daily(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly recurring revenue and paying users for each day with an active subscription."""
    return sort_small_report(
        open_models(spark, source_dir, as_of)["fct_mrr_daily"], "date_day"
    )


def mart_uptime_region_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily fleet uptime by region and asset type."""
    return open_models(spark, source_dir)["mart_uptime_region_daily"]


def mart_worst_assets_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten assets with the lowest uptime per day, sorted by day and ascending uptime."""
    mart = open_models(spark, source_dir)["mart_worst_assets_daily"]
    return sort_small_report(
        mart, "date_day", "uptime_pct", F.desc("downtime_hours"), "asset_id"
    )


def mart_mttr_region_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mean time to recovery and incidents per 100 assets by day, region and asset type."""
    return open_models(spark, source_dir)["mart_mttr_region_daily"]


def mart_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return day-7 and day-30 retention for each monthly signup cohort."""
    mart = open_models(spark, source_dir)["mart_retention_cohorts"]
    return sort_small_report(mart, F.asc_nulls_last("cohort_month"))


def mart_revenue_summary_monthly(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return average and month-end MRR and paying users for each month."""
    mart = open_models(spark, source_dir, as_of)["mart_revenue_summary_monthly"]
    return sort_small_report(mart, "month_start")
