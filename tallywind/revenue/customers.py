"""Paying customers, conversion and subscription survival. All inputs are staging tables."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywind.functions.money import monthly_revenue_twelfths
from tallywind.functions.predicates import is_ever_active
from tallywind.operators.intervals import merge_periods

CONVERSION_DAYS = 60


def paid_periods(subscriptions: DataFrame) -> DataFrame:
    """Return paid periods with a user ID and at least one active day, with MRR in ``twelfths``."""
    with_mrr = subscriptions.filter(is_ever_active()).withColumn(
        "twelfths", monthly_revenue_twelfths()
    )
    return with_mrr.filter("twelfths > 0 AND user_id IS NOT NULL")


def first_payments(subscriptions: DataFrame) -> DataFrame:
    """Return the start date of each user's earliest paid period as ``first_paying_day``."""
    periods = paid_periods(subscriptions)
    return periods.groupBy("user_id").agg(F.min("start_date").alias("first_paying_day"))


def flag_paying_users(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add ``is_paid``, true if the user ever had a subscription, regardless of price or dates."""
    subscribers = (
        subscriptions.select("user_id").distinct().withColumn("is_paid", F.lit(True))
    )
    return users.join(subscribers, "user_id", "left").fillna({"is_paid": False})


def merge_paid_periods(subscriptions: DataFrame) -> DataFrame:
    """Merge each user's overlapping or adjacent paid periods so plan changes don't count as churn.

    A merged period is open-ended if any of its source periods is.
    """
    periods = paid_periods(subscriptions).selectExpr(
        "user_id", "start_date AS start", "end_date AS end"
    )
    merged_periods = merge_periods(periods, ["user_id"])
    return merged_periods.withColumnsRenamed(
        {"start": "spell_start", "end": "spell_end"}
    )


def conversion_by_channel(
    users: DataFrame, subscriptions: DataFrame, within_days: int = CONVERSION_DAYS
) -> DataFrame:
    """Compute the paid conversion rate and median days to convert by signup month and channel.

    Only conversions within ``within_days`` count, and paying before signup counts as 0 days. The
    median's buffer counts distinct values, so it has at most ``within_days + 1`` entries per cohort.
    """
    days_to_pay = F.datediff("first_paying_day", F.to_date("created_at"))
    signups = (
        users.filter("created_at IS NOT NULL")
        .join(first_payments(subscriptions), "user_id", "left")
        .withColumn(
            "wait",
            F.when(days_to_pay <= within_days, F.greatest(days_to_pay, F.lit(0))),
        )
    )
    return signups.groupBy(
        F.trunc("created_at", "month").alias("cohort_month"), "signup_channel"
    ).agg(
        F.count("*").alias("signups"),
        F.count("wait").alias("converted_users"),
        (F.count("wait") / F.count("*")).alias("conversion_rate"),
        F.median("wait").alias("median_days"),
    )


def subscription_survival(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute each plan's Kaplan-Meier curve, with one row per duration at which a period ended.

    Periods still active on ``as_of`` are right-censored at that date. Periods are aggregated by
    duration first, so each window partition has at most one row per duration in days.
    """
    cutoff = F.lit(as_of)
    duration = F.datediff(F.least("end_date", cutoff), "start_date")
    duration_counts = (
        subscriptions.filter(is_ever_active() & (F.col("start_date") < cutoff))
        .groupBy("plan_id", duration.alias("length_days"))
        .agg(
            F.count("*").alias("periods"),
            F.count_if(F.col("end_date") <= cutoff).alias("ended"),
        )
    )
    window = Window.partitionBy("plan_id")
    at_risk = F.sum("periods").over(window.orderBy(F.desc("length_days")))
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        window.orderBy("length_days")
    )
    return (
        duration_counts.select(
            "plan_id", "length_days", at_risk.alias("at_risk"), "ended"
        )
        .filter("ended > 0")
        .withColumn("survival", survival)
    )
