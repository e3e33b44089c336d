"""Approximate usage metrics from fixed-size sketches, which avoid a shuffle by user."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.functions.times import GRAINS, explode_periods
from tallywind.product.engagement import filter_attributable_events

# 2**14 registers take at most 16 kB and have a standard error of about 0.8 %.
SKETCH_PRECISION = 14

# Spark counts up to this many users exactly. Beyond that, the error in a count is less than
# 3.5 / TRACKED_USERS of the month's events.
TRACKED_USERS = 10_000


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active users per ``date_day``."""
    events_by_day = filter_attributable_events(events).groupBy(
        F.to_date("event_ts").alias("date_day")
    )
    return events_by_day.agg(
        F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch")
    )


def estimate_active_users(
    sketches: DataFrame, grains: tuple[str, ...] = GRAINS
) -> DataFrame:
    """Estimate distinct users per period at each grain by merging the daily sketches."""
    return (
        sketches.select(explode_periods("date_day", grains), "sketch")
        .groupBy("grain", "metric_time")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_users"))
    )


def heavy_users(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users with at least ``min_share`` of a month's events, using a frequent-items sketch.

    The threshold is lowered by the sketch's maximum error, so there are no false negatives. Users
    below ``min_share`` by less than twice that error may appear as false positives.
    """
    threshold = min_share - 3.5 / TRACKED_USERS
    if threshold * TRACKED_USERS < 1:
        raise ValueError(
            f"a share of {min_share} is too small to be told from the sketch's error"
        )
    top_k = math.ceil(1 / threshold)
    monthly_top_k = (
        filter_attributable_events(events)
        .groupBy(F.trunc("event_ts", "month").alias("month_start"))
        .agg(
            F.expr(f"approx_top_k(user_id, {top_k}, {TRACKED_USERS})").alias("top"),
            F.count("*").alias("month_events"),
        )
    )
    top_users = monthly_top_k.select(
        "month_start", F.inline("top").alias("user_id", "event_count"), "month_events"
    )
    return top_users.filter(F.col("event_count") >= F.col("month_events") * threshold)
