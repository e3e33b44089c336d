"""Predict 60-day churn for paying users."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.functions.predicates import is_active_on
from tallywind.learning.classifier import ModelStore, build_feature_columns, with_score
from tallywind.revenue.customers import paid_periods
from tallywind.sources.scratch import materialize

HORIZON_DAYS = 60
USAGE_LOOKBACK_DAYS = 90
DAYS_BETWEEN_SNAPSHOTS = 30

FEATURES = {
    "account_age": "log1p(greatest(datediff(snapshot, created_at), 0))",
    "paying_age": "log1p(datediff(snapshot, first_paying_day))",
    "revenue": "log1p(twelfths)",
    "billed_annually": "annual",
    "active_last_fortnight": "log1p(days_in_fortnight)",
    "active_last_month": "log1p(days_in_month)",
    "active_before": "log1p(days_before)",
    "recency": f"log1p({USAGE_LOOKBACK_DAYS}) - log1p(idle_days)",
    "key_action_share": "key_actions / events",
}


def build_churn_snapshots(
    users: DataFrame, subscriptions: DataFrame, usage: DataFrame, as_of: date
) -> DataFrame:
    """Build features and the ``churned`` label for each paying user on each ``snapshot`` date.

    Snapshots are 30 days apart, from ``as_of`` back to the first payment. To avoid leakage, features
    use nothing after the snapshot, not even scheduled end dates. Only the label looks ahead.
    """
    snapshot = F.col("snapshot")
    is_active = is_active_on(snapshot)
    earliest_affected_date = F.col("start_date") - HORIZON_DAYS
    billing = (
        _explode_snapshots(
            paid_periods(subscriptions), as_of, earliest_affected_date, F.lit(as_of)
        )
        .groupBy("user_id", "snapshot")
        .agg(
            F.min("start_date").alias("first_paying_day"),
            F.sum(F.when(is_active, F.col("twelfths"))).alias("twelfths"),
            F.bool_or(is_active & (F.col("billing_period") == "annual")).alias(
                "annual"
            ),
            (~F.bool_or(is_active_on(snapshot + HORIZON_DAYS)))
            .cast("int")
            .alias("churned"),
        )
        .filter("twelfths IS NOT NULL")
    )
    activity = (
        _explode_snapshots(
            usage,
            as_of,
            F.col("date_day"),
            F.col("date_day") + (USAGE_LOOKBACK_DAYS - 1),
        )
        .withColumn("age", F.datediff(snapshot, "date_day"))
        .groupBy("user_id", "snapshot")
        .agg(
            F.expr("count_if(age < 14) AS days_in_fortnight"),
            F.expr("count_if(age < 30) AS days_in_month"),
            F.expr("count_if(age >= 30) AS days_before"),
            F.expr("min(age) AS idle_days"),
            F.expr("sum(event_count) AS events"),
            F.expr("sum(create_alert_count + export_report_count) AS key_actions"),
        )
    )
    return (
        billing.join(activity, ["user_id", "snapshot"], "left")
        .join(users, "user_id", "left")
        .select("user_id", "snapshot", "churned", *build_feature_columns(FEATURES))
    )


def predict_churn(
    users: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    as_of: date,
    model_store: ModelStore,
) -> DataFrame:
    """Train on snapshots whose label is known by ``as_of`` and score users paying on that date."""
    snapshots = materialize(build_churn_snapshots(users, subscriptions, usage, as_of))
    model = model_store.obtain(
        snapshots.filter(F.col("snapshot") + HORIZON_DAYS <= as_of), FEATURES, "churned"
    )
    scored = with_score(model, snapshots.filter(F.col("snapshot") == as_of))
    return scored.select("user_id", "score", "churned")


def _explode_snapshots(
    df: DataFrame, as_of: date, start: Column, end: Column
) -> DataFrame:
    """Repeat each row for every ``snapshot`` date from ``start`` to ``end``, inclusive."""
    max_offset, min_offset = (
        F.datediff(F.lit(as_of), bound) / DAYS_BETWEEN_SNAPSHOTS
        for bound in (start, end)
    )
    max_offset = F.floor(max_offset).cast("int")
    min_offset = F.greatest(F.ceil(min_offset), F.lit(0)).cast("int")
    offsets = F.when(min_offset <= max_offset, F.sequence(min_offset, max_offset))
    exploded = df.withColumn("ago", F.explode(offsets))
    return exploded.withColumn(
        "snapshot", F.lit(as_of) - F.col("ago") * DAYS_BETWEEN_SNAPSHOTS
    )
