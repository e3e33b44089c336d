"""Operators for merging half-open intervals and sessionizing events.

Intervals use the columns ``start`` and ``end``. Rows are pre-aggregated into time buckets, so the
window function sees at most one row per key and bucket, even for heavily skewed keys.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywind.functions.times import time_bucket

# An epoch day later than any timestamp, used in place of a null end date when sorting.
_OPEN_END_SENTINEL = 2_000_000_000


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent date periods per key. A null end means open-ended.

    Returns the keys, ``start``, ``end`` and ``period_count``.
    """
    open_end = F.date_from_unix_date(F.lit(_OPEN_END_SENTINEL))
    per_start = periods.groupBy(*keys, "start").agg(
        F.max(F.coalesce("end", open_end)).alias("end"),
        F.count("*").alias("period_count"),
    )
    merged = merge_intervals(per_start, keys, ["period_count"])
    return merged.withColumn("end", F.nullif("end", open_end))


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group each key's events into sessions where consecutive events are at most ``gap`` apart.

    Returns the keys, ``start`` (first event time), ``end`` (last event time plus ``gap``) and
    ``aggs``, which must be additive aggregates such as counts. Events in the same ``gap``-wide time
    bucket always share a session, so each bucket is aggregated before sorting.
    """
    aggs = aggs or {}
    buckets = df.groupBy(*keys, time_bucket(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("start"),
        (F.max(time_col) + F.lit(gap)).alias("end"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return merge_intervals(buckets, keys, list(aggs))


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping or adjacent intervals and sum ``sum_cols``. Ends must not be null.

    A single task sorts all of a key's intervals, so the caller must bound the number per key.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    is_continuation = F.col("start") <= max_preceding_end(keys)
    start_marker = F.when(is_continuation, None).otherwise(F.col("start"))
    merged_start = F.max(start_marker).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        intervals.withColumn("start", merged_start)
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), *(F.sum(name).alias(name) for name in sum_cols))
    )


def max_preceding_end(keys: Sequence[str]) -> Column:
    """Return the maximum end of the key's preceding intervals, or null for its first interval."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("end").over(window)
