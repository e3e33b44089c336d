"""Fact tables for daily revenue, daily usage per user, asset uptime and incidents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.functions.money import twelfths_to_pounds, monthly_revenue_twelfths
from tallywind.functions.predicates import is_ever_active, is_up
from tallywind.operators.intervals import merge_periods
from tallywind.operators.joins import union_all
from tallywind.operators.sweeps import active_totals


def fct_asset_uptime_hourly(
    telemetry: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Flag staged readings with ``is_up``: 1 for status ``up``, 0 for any other status or null."""
    return telemetry.select("asset_id", "ts", is_up().cast("int").alias("is_up"), *keep)


def fct_asset_uptime_daily(hourly: DataFrame) -> DataFrame:
    """Compute the uptime ratio (0 to 1) per asset and day.

    Each reading counts as one hour, and hours without a reading are excluded.
    """
    return hourly.groupBy("asset_id", F.to_date("ts").alias("date_day")).agg(
        F.avg("is_up").alias("uptime_pct"),
        F.count_if(F.col("is_up") == 0).alias("downtime_hours"),
        F.count("*").alias("total_hours"),
    )


def fct_incidents(incidents: DataFrame) -> DataFrame:
    """Build the incident fact, with one row per staged ticket version."""
    return incidents.select(
        "incident_id",
        "asset_id",
        "start_ts",
        "end_ts",
        "duration_hours",
        "severity",
        "cause",
    )


def usage_by_day(
    events: DataFrame, *more_measures: Column, more_keys: Sequence[str] = ()
) -> DataFrame:
    """Count events per user and day, including groups with a null user or date."""
    event_type = F.col("event_type")
    return events.groupBy(
        "user_id", F.to_date("event_ts").alias("date_day"), *more_keys
    ).agg(
        F.count("*").alias("event_count"),
        F.count_if(event_type == "create_alert").alias("create_alert_count"),
        F.count_if(event_type == "export_report").alias("export_report_count"),
        *more_measures,
    )


def fct_usage_daily(events: DataFrame) -> DataFrame:
    """Aggregate usage per user and day. Inactive days have no row, so ``is_active`` is always 1."""
    return usage_by_day(events).withColumn("is_active", F.lit(1))


def activity(events: DataFrame) -> DataFrame:
    """Return ``user_id``, ``date_day`` and ``is_active`` for each event, without aggregating.

    Use this instead of ``fct_usage_daily`` to avoid a shuffle when duplicates do not matter, such
    as in a distinct count.
    """
    return events.selectExpr(
        "user_id", "to_date(event_ts) AS date_day", "1 AS is_active"
    )


def revenue_by_day(
    subscriptions: DataFrame, keys: Sequence[str], until: Column
) -> DataFrame:
    """Compute daily ``mrr_gbp`` and ``paying_users`` per key.

    Only days before ``until`` with an active subscription period are included. Revenue is additive
    across periods but user counts are not, so each paying user's periods are merged before the
    sweep-line aggregation. Revenue is null if no active period has an amount.
    """
    periods = subscriptions.filter(is_ever_active()).select(
        *keys,
        "user_id",
        F.col("start_date").alias("start"),
        F.col("end_date").alias("end"),
        monthly_revenue_twelfths().alias("twelfths"),
    )
    amounts = periods.selectExpr(
        *keys,
        "start",
        "end",
        "twelfths",
        "1 AS active",
        "int(twelfths IS NOT NULL) AS priced",
    )
    paid_periods = periods.filter("twelfths > 0 AND user_id IS NOT NULL")
    merged_paid_periods = merge_periods(paid_periods, [*keys, "user_id"]).selectExpr(
        *keys, "start", "end", "1 AS paying_users"
    )
    measures = ["twelfths", "active", "priced", "paying_users"]
    totals = active_totals(
        union_all([amounts, merged_paid_periods]), keys, measures, until
    )
    return totals.filter("active > 0").select(
        F.col("at").alias("date_day"),
        *keys,
        F.when(F.col("priced") > 0, twelfths_to_pounds(F.col("twelfths"))).alias(
            "mrr_gbp"
        ),
        "paying_users",
    )


def fct_mrr_daily(subscriptions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute monthly recurring revenue and paying users for each day with an active subscription.

    The date range ends at the latest ``end_date`` (exclusive). Only when every period is open-ended
    does it end at ``as_of`` (exclusive), which defaults to today.
    """
    return revenue_by_day(
        subscriptions, [], subscriptions.agg(calendar_end(as_of)).scalar()
    )


def revenue_span(subscriptions: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the first and last ``date_day`` of ``fct_mrr_daily`` using a single aggregation."""
    ever_active = is_ever_active()
    bounds = subscriptions.agg(
        calendar_end(as_of).alias("until"),
        F.min(F.when(ever_active, F.col("start_date"))).alias("first"),
        F.max(F.when(ever_active, F.col("end_date"))).alias("last_end"),
        F.min(F.when(F.isnull("end_date"), F.col("start_date"))).alias("first_open"),
    )
    last_day_sql = "if(first_open < until, until, last_end) - 1"
    return bounds.filter("first < until").selectExpr(
        f"explode(array(first, {last_day_sql})) AS date_day"
    )


def calendar_end(as_of: date | None) -> Column:
    """Return an aggregate over all periods that gives the exclusive end date for daily revenue."""
    return F.coalesce(F.max("end_date"), F.lit(as_of) if as_of else F.current_date())
