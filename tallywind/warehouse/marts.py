"""Reporting marts that aggregate facts by day, month, region or cohort.

Dimensions must have one row per ID, and daily facts one row per ID and day. Even the most active
user or asset has at most one row per day in a daily fact, so joins on those facts are not skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywind.functions.predicates import any_of
from tallywind.operators.joins import lookup, union_all

# Inclusive ranges of days since signup. A user with any activity in a range counts as retained.
RETENTION_WINDOWS = ((7, 13), (30, 36))


def mart_uptime_region_daily(daily: DataFrame, assets: DataFrame) -> DataFrame:
    """Aggregate uptime by day, region and asset type.

    Assets are weighted equally, and unknown assets are excluded.
    """
    return (
        daily.join(assets, "asset_id")
        .groupBy("date_day", "region", "asset_type")
        .agg(
            F.avg("uptime_pct").alias("avg_uptime_pct"),
            F.sum("downtime_hours").alias("downtime_hours"),
            F.sum("total_hours").alias("total_hours"),
            F.count("*").alias("n_assets"),
        )
    )


def mart_worst_assets_daily(
    daily: DataFrame, assets: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` registered assets with the lowest uptime for each day.

    Ties are broken by highest downtime, then lowest asset ID. Filtering directly on the rank lets
    Spark limit each task to ``k`` rows per day before the shuffle.
    """
    rank_window = Window.partitionBy("date_day").orderBy(
        "uptime_pct", F.desc("downtime_hours"), "asset_id"
    )
    ranked = daily.join(assets, "asset_id").withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "date_day",
        "asset_id",
        "region",
        "asset_type",
        "capacity_kw",
        "uptime_pct",
        "downtime_hours",
        "total_hours",
    )


def mart_mttr_region_daily(incidents: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute mean time to recovery and incidents per 100 assets by start day, region and asset type.

    Fleet size includes every registered asset, regardless of installation date. Incidents are
    excluded if their asset is unknown or has a null region or type.
    """
    group_keys = ["region", "asset_type"]
    fleet_sizes = assets.groupBy(*group_keys).agg(F.count("*").alias("fleet_assets"))
    daily_incidents = (
        lookup(incidents, assets.select("asset_id", *group_keys), ["asset_id"])
        .groupBy(F.to_date("start_ts").alias("date_day"), *group_keys)
        .agg(
            F.avg("duration_hours").alias("mttr_hours"),
            F.count("*").alias("incident_count"),
        )
    )
    return daily_incidents.join(fleet_sizes, group_keys).select(
        *daily_incidents.columns,
        "fleet_assets",
        (F.col("incident_count") * 100 / F.col("fleet_assets")).alias(
            "incidents_per_100_assets"
        ),
    )


def days_since_signup(users: DataFrame, usage: DataFrame) -> DataFrame:
    """Inner join active usage to users and add ``day_n``, the calendar days since signup."""
    active_days = usage.filter("is_active = 1").join(users, "user_id")
    return active_days.withColumn(
        "day_n", F.datediff("date_day", F.to_date("created_at"))
    )


def mart_retention_cohorts(
    users: DataFrame,
    usage: DataFrame,
    windows: Sequence[tuple[int, int]] = RETENTION_WINDOWS,
) -> DataFrame:
    """Compute retained user counts and rates per monthly signup cohort for each retention window.

    Output columns are named after each window's first day. Cohort size includes users who were
    never active or who signed up too recently to reach a window. Duplicate users count once, and
    users with a null ID are not counted.
    """
    retention_flags = {
        f"retained_d{start}": F.col("day_n").between(start, end)
        for start, end in windows
    }
    cohort_cols = [F.trunc("created_at", "month").alias("cohort_month"), "user_id"]
    retained_activity = (
        days_since_signup(users, usage)
        .filter(any_of(retention_flags.values()))
        .select(
            *cohort_cols,
            *(condition.alias(name) for name, condition in retention_flags.items()),
        )
    )
    cohort_size = F.count("user_id")
    return (
        union_all([users.select(*cohort_cols), retained_activity])
        .groupBy("cohort_month", "user_id")
        .agg(*(F.bool_or(name).alias(name) for name in retention_flags))
        .groupBy("cohort_month")
        .agg(
            cohort_size.alias("cohort_size"),
            *(F.count_if(name).alias(f"{name}_users") for name in retention_flags),
            *(
                F.try_divide(F.count_if(name), cohort_size).alias(f"{name}_rate")
                for name in retention_flags
            ),
        )
    )


def mart_revenue_summary_monthly(mrr_daily: DataFrame) -> DataFrame:
    """Compute monthly average and month-end MRR and paying users from the days in ``mrr_daily``."""
    date_with_mrr = F.when(F.isnotnull("mrr_gbp"), F.col("date_day"))
    return mrr_daily.groupBy(F.trunc("date_day", "month").alias("month_start")).agg(
        F.avg("mrr_gbp").alias("avg_mrr_gbp"),
        F.max_by("mrr_gbp", date_with_mrr).alias("end_of_month_mrr_gbp"),
        F.avg("paying_users").alias("avg_paying_users"),
        F.max_by("paying_users", "date_day").alias("end_of_month_paying_users"),
    )
