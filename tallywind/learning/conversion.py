"""Predict paid conversion within 60 days from signup channel and first-week activity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.learning.classifier import (
    ModelStore,
    build_feature_columns,
    one_hot,
    with_score,
)
from tallywind.revenue.customers import CONVERSION_DAYS, first_payments
from tallywind.sources.scratch import materialize
from tallywind.vocabulary import SIGNUP_CHANNELS
from tallywind.warehouse.marts import days_since_signup

OBSERVED_DAYS = 7

FEATURES = {
    **one_hot("signup_channel", SIGNUP_CHANNELS),
    "regularity": "log1p(active_days)",
    "volume": "log1p(events)",
    "alerting": "log1p(alerts)",
    "exporting": "log1p(exports)",
    "staying_power": "last_day_n",
}


def build_signup_features(
    users: DataFrame, subscriptions: DataFrame, usage: DataFrame
) -> DataFrame:
    """Build first-week features and the ``converted`` label for each user with a ``signup_day``."""
    first_week = (
        days_since_signup(users, usage)
        .filter(F.col("day_n").between(0, OBSERVED_DAYS - 1))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_days"),
            F.sum("event_count").alias("events"),
            F.sum("create_alert_count").alias("alerts"),
            F.sum("export_report_count").alias("exports"),
            F.max("day_n").alias("last_day_n"),
        )
    )
    is_converted = F.datediff("first_paying_day", "signup_day") <= CONVERSION_DAYS
    return (
        users.filter("created_at IS NOT NULL")
        .withColumn("signup_day", F.to_date("created_at"))
        .join(first_week, "user_id", "left")
        .join(first_payments(subscriptions), "user_id", "left")
        .withColumn("converted", F.when(is_converted, 1).otherwise(0))
        .select("user_id", "signup_day", "converted", *build_feature_columns(FEATURES))
    )


def predict_conversion(
    signup_features: DataFrame,
    trained_before: date,
    scored_from: date,
    model_store: ModelStore,
) -> DataFrame:
    """Train on signups before ``trained_before`` and score those on or after ``scored_from``."""
    if (scored_from - trained_before).days < CONVERSION_DAYS:
        raise ValueError(
            f"training outcomes take {CONVERSION_DAYS} days to become known"
        )
    dataset = materialize(signup_features)
    signup_day = F.col("signup_day")
    model = model_store.obtain(
        dataset.filter(signup_day < trained_before), FEATURES, "converted"
    )
    scored = with_score(model, dataset.filter(signup_day >= scored_from))
    return scored.select("user_id", "score", "converted")
