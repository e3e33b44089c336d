"""Product usage reports over a directory of source feeds."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywind.defaults import AS_OF
from tallywind.product import accounts, engagement, funnel, sketches
from tallywind.sources.scratch import scratch_folder
from tallywind.sources.tables import write_table
from tallywind.warehouse.catalog import open_models
from tallywind.warehouse.queries import fct_usage_daily, stg_events


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exact daily, trailing weekly and trailing monthly active users, with stickiness."""
    return engagement.rolling_active_users(fct_usage_daily(spark, source_dir))


def activation_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the share of users who take a key action in their first week, by month and channel."""
    models = open_models(spark, source_dir)
    return engagement.activation_rate(models["dim_user"], models["stg_events"])


def signup_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count new users who log in, then view a dashboard, then take a key action within 14 days."""
    models = open_models(spark, source_dir)
    return funnel.signup_funnel(models["dim_user"], models["stg_events"])


def retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the retention curve of each signup cohort by week since signup."""
    models = open_models(spark, source_dir)
    return engagement.retention_matrix(models["dim_user"], models["fct_usage_daily"])


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return user sessions with key action counts, using a 30-minute inactivity timeout."""
    return engagement.user_sessions(stg_events(spark, source_dir))


def usage_by_plan(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count monthly events and active users by the plan active on the day of usage."""
    models = open_models(spark, source_dir)
    return accounts.usage_by_plan(
        models["fct_usage_daily"], models["stg_subscriptions"], as_of
    )


def user_summary(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return one row per user with usage, current MRR and customer state."""
    models = open_models(spark, source_dir)
    return accounts.user_summary(
        models["dim_user"],
        models["stg_subscriptions"],
        models["fct_usage_daily"],
        as_of,
    )


def approx_active_users(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``daily_user_sketches`` table and estimate active users from it at every grain."""
    path = posixpath.join(output_dir or scratch_folder(spark), "daily_user_sketches")
    sketches_df = write_table(
        sketches.daily_user_sketches(stg_events(spark, source_dir)), path
    )
    return sketches.estimate_active_users(sketches_df)


def approx_heavy_users(
    spark: SparkSession, source_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Return each month's heavy-hitter accounts by event count, such as integrations."""
    return sketches.heavy_users(stg_events(spark, source_dir), min_share)
