"""Back-office adjustments that override feed data for a given day.

An adjustment applies to each of its non-null IDs. Adjustments with a null date or an unknown ID
are ignored, and duplicates apply once. Events and readings are overridden for a whole day, so
those overrides are applied to the daily facts, which have at most one row per user or asset per day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def void_usage(usage: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Drop daily usage rows whose user and date match an adjustment."""
    valid_usage = usage.join(
        _distinct_adjustment_days(adjustments, "user_id"),
        ["user_id", "date_day"],
        "left_anti",
    )
    return valid_usage.select(*usage.columns)


def force_downtime(daily_uptime: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Count all readings for an adjusted asset and day as downtime, without adding readings."""
    forced_days = _distinct_adjustment_days(adjustments, "asset_id").withColumn(
        "is_forced", F.lit(True)
    )
    overrides = {
        "uptime_pct": F.expr("if(is_forced, 0, uptime_pct)"),
        "downtime_hours": F.expr("if(is_forced, total_hours, downtime_hours)"),
    }
    flagged_uptime = daily_uptime.join(forced_days, ["asset_id", "date_day"], "left")
    return flagged_uptime.withColumns(overrides).select(*daily_uptime.columns)


def end_periods(subscriptions: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Cap each staged subscription's ``end_date`` at its earliest adjustment date."""
    adjustment_days = _select_adjustments(adjustments, "subscription_id")
    earliest_days = adjustment_days.groupBy("subscription_id").agg(
        F.min("date_day").alias("entered")
    )
    joined_df = subscriptions.join(earliest_days, "subscription_id", "left")
    return joined_df.withColumn("end_date", F.least("end_date", "entered")).drop(
        "entered"
    )


def _select_adjustments(adjustments: DataFrame, key: str) -> DataFrame:
    valid_adjustments = adjustments.filter(
        F.isnotnull(key) & F.isnotnull("effective_date")
    )
    return valid_adjustments.select(key, F.to_date("effective_date").alias("date_day"))


def _distinct_adjustment_days(adjustments: DataFrame, key: str) -> DataFrame:
    return _select_adjustments(adjustments, key).distinct()
