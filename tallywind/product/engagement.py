"""Engagement metrics: active users, activation, retention and sessions.

``usage`` is the daily usage fact. It has one row per day for even the busiest account, so joins
and windows by user are not skewed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywind.functions.predicates import is_key_action
from tallywind.operators.intervals import sessionize
from tallywind.operators.sweeps import active_totals
from tallywind.warehouse.facts import fct_usage_daily
from tallywind.warehouse.marts import days_since_signup

# Trailing window length of each metric in days, including the current day.
TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}
ACTIVATION_DAYS = 7
SESSION_GAP = timedelta(minutes=30)


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Return the staged events that have both a user id and a timestamp."""
    return events.filter("user_id IS NOT NULL AND event_ts IS NOT NULL")


def rolling_active_users(usage: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and ``stickiness`` (DAU / MAU) for every day.

    Each active day starts an interval that ends when the trailing window expires or the user is
    next active. A user's intervals never overlap, so a sweep line counts distinct users without
    exploding each active day into all thirty windows that contain it.
    """
    next_active_day = F.lead("start").over(
        Window.partitionBy("user_id").orderBy("start")
    )
    gap_days = F.least(
        F.datediff(next_active_day, "start"), F.lit(max(TRAILING_DAYS.values()))
    )
    gap_counts = (
        usage.filter("user_id IS NOT NULL AND date_day IS NOT NULL")
        .withColumnRenamed("date_day", "start")
        .select("start", gap_days.alias("gap"))
        .groupBy("start", "gap")
        .agg(F.count("*").alias("users"))
    )
    gaps_by_window = gap_counts.withColumn(
        "width", F.explode(F.lit(list(TRAILING_DAYS.values())))
    )
    intervals = gaps_by_window.selectExpr(
        "start",
        "start + least(gap, width) AS end",
        *(
            f"if(width = {days}, users, 0) AS {name}"
            for name, days in TRAILING_DAYS.items()
        ),
    )
    last_active_day = F.max(F.when(F.col("dau") > 0, F.col("at"))).over(
        Window.partitionBy()
    )
    return (
        active_totals(intervals, [], list(TRAILING_DAYS))
        .withColumn("last_active", last_active_day)
        .filter("at <= last_active")
        .selectExpr(
            "at AS date_day", *TRAILING_DAYS, "try_divide(dau, mau) AS stickiness"
        )
    )


def activation_rate(
    users: DataFrame, events: DataFrame, within_days: int = ACTIVATION_DAYS
) -> DataFrame:
    """Compute the share of users with a key action ``within_days``, by signup month and channel."""
    key_action_days = fct_usage_daily(events.filter(is_key_action()))
    activated_users = (
        days_since_signup(users, key_action_days)
        .filter(F.col("day_n").between(0, within_days - 1))
        .select("user_id", F.lit(True).alias("activated"))
        .distinct()
    )
    return (
        users.filter("created_at IS NOT NULL")
        .join(activated_users, "user_id", "left")
        .groupBy(_cohort_month(), "signup_channel")
        .agg(
            F.count("*").alias("signups"),
            F.count("activated").alias("activated_users"),
            (F.count("activated") / F.count("*")).alias("activation_rate"),
        )
    )


def retention_matrix(users: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute the share of each monthly signup cohort that was active in each week since signup."""
    weekly_active = (
        days_since_signup(users, usage)
        .filter("day_n >= 0")
        .groupBy(_cohort_month(), F.expr("int(day_n div 7)").alias("week_n"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    cohort_sizes = users.groupBy(_cohort_month()).agg(F.count("*").alias("cohort_size"))
    # Safe to broadcast: there is only one row per calendar month.
    return weekly_active.join(F.broadcast(cohort_sizes), "cohort_month").selectExpr(
        "cohort_month",
        "week_n",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention_rate",
    )


def user_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity longer than ``gap``."""
    aggregates = {
        "event_count": F.count("*"),
        "key_actions": F.count_if(is_key_action()),
    }
    return sessionize(
        filter_attributable_events(events), ["user_id"], "event_ts", gap, aggregates
    ).select(
        "user_id",
        F.col("start").alias("session_start"),
        (F.col("end") - F.lit(gap)).alias("session_end"),
        *aggregates,
    )


def _cohort_month() -> Column:
    return F.trunc("created_at", "month").alias("cohort_month")
