"""Account usage joined with subscription and billing data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.functions.money import twelfths_to_pounds
from tallywind.functions.predicates import is_active_on, is_ever_active
from tallywind.functions.times import DAY
from tallywind.revenue.customers import paid_periods


def user_summary(
    users: DataFrame, subscriptions: DataFrame, usage: DataFrame, as_of: date
) -> DataFrame:
    """Return each user's lifetime usage, with their MRR and state on the day before ``as_of``."""
    snapshot_date = F.lit(as_of - DAY)
    activity = usage.groupBy("user_id").agg(
        F.sum("event_count").alias("event_count"),
        F.count("date_day").alias("active_days"),
        F.max("date_day").alias("last_active_day"),
    )
    mrr_twelfths = F.col("twelfths")
    billing = (
        paid_periods(subscriptions)
        .filter(F.col("start_date") <= snapshot_date)
        .groupBy("user_id")
        .agg(
            F.sum(F.when(is_active_on(snapshot_date), mrr_twelfths).otherwise(0)).alias(
                "twelfths"
            )
        )
    )
    state = (
        F.when(mrr_twelfths > 0, "paying")
        .when(mrr_twelfths == 0, "churned")
        .otherwise("never_paid")
    )
    return (
        users.join(activity, "user_id", "left")
        .join(billing, "user_id", "left")
        .select(
            *activity.columns,
            twelfths_to_pounds(mrr_twelfths).alias("mrr_gbp"),
            state.alias("customer_state")
        )
        .fillna(0, ["event_count", "active_days", "mrr_gbp"])
    )


def with_active_plan(
    usage: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Add the ``plan_id`` of the subscription period active for each user and day, or null.

    When periods overlap, the latest start date takes precedence, then the highest id.

    Joining on the user alone would produce a cross product of an account's days and periods.
    Instead, periods are split into monthly segments, and segments with the same date range are
    deduplicated by precedence. This leaves at most 496 segments per user and month, one for each
    pair of first and last day. Periods are not split from the month of ``as_of`` onwards; the
    result does not depend on that date.
    """
    as_of_month = F.lit(as_of.replace(day=1))
    first_month = F.least(F.trunc("start_date", "month"), as_of_month)
    last_month = F.least(F.trunc(F.date_sub("end_date", 1), "month"), as_of_month)
    month_end = F.when(F.col("month") < as_of_month, F.add_months("month", 1))
    segments = (
        subscriptions.filter(is_ever_active())
        .withColumn(
            "month",
            F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))),
        )
        .groupBy(
            "user_id",
            "month",
            F.greatest("start_date", "month").alias("start"),
            F.least("end_date", month_end).alias("end"),
        )
        .agg(
            F.max(F.struct("start_date", "subscription_id", "plan_id")).alias("period")
        )
        .groupBy("user_id", "month")
        .agg(F.collect_list(F.struct("period", "start", "end")).alias("pieces"))
    )
    day = F.col("date_day")
    active_segments = F.filter(
        "pieces",
        lambda segment: (segment.start <= day)
        & (segment.end.isNull() | (segment.end > day)),
    )
    return (
        usage.withColumn("month", F.least(F.trunc(day, "month"), as_of_month))
        .join(segments, ["user_id", "month"], "left")
        .select(
            *usage.columns, F.array_max(active_segments).period.plan_id.alias("plan_id")
        )
    )


def usage_by_plan(usage: DataFrame, subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Count events and distinct users by month and the plan active on the day of usage."""
    attributable_usage = usage.filter("user_id IS NOT NULL AND date_day IS NOT NULL")
    return (
        with_active_plan(attributable_usage, subscriptions, as_of)
        .groupBy(F.trunc("date_day", "month").alias("month_start"), "plan_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count_distinct("user_id").alias("active_users"),
        )
    )
