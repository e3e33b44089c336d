"""Sweep-line aggregation of interval measures over time.

Joining every day to every interval is O(days * intervals). A sweep instead adds an interval's
measures at its start and subtracts them at its end. These deltas are summed per time step before
any window function runs, so a window partition has at most one row per day or month.

The time step, stored in the ``at`` column, is a date or an integer such as a month index.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def net_changes(
    intervals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the net change in each measure per key and time step ``at``.

    Intervals are half-open, ``[start, end)``, and must not be empty. A null end means open-ended,
    and null measures are treated as zero.
    """
    endpoints = intervals.select(
        *keys, *measures, F.expr("stack(2, start, 1, end, -1)").alias("at", "sign")
    )
    return (
        endpoints.filter("at IS NOT NULL")
        .groupBy(*keys, "at")
        .agg(
            *(
                F.expr(f"sum(sign * coalesce({name}, 0))").alias(name)
                for name in measures
            )
        )
    )


def running_total(measure: Column | str, keys: Sequence[str]) -> Column:
    """Return a measure's cumulative sum per key, up to and including the current time step."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(measure).over(window)


def forward_fill(df: DataFrame, keys: Sequence[str], until: Column | None) -> DataFrame:
    """Forward-fill each row up to the key's next row or ``until`` (exclusive), whichever is first.

    Adds an ``age`` column that is 0 in the original row and increments in each filled row. Without
    ``until``, a key's last row only marks the end of its series and is dropped.
    """
    next_at = F.lead("at").over(Window.partitionBy(*keys).orderBy("at"))
    spans = df.withColumn("_stop", next_at)
    if until is not None:
        spans = spans.withColumn("_stop", F.least("_stop", until))
    return spans.filter("at < _stop").select(
        *(name for name in df.columns if name != "at"),
        F.posexplode(F.sequence("at", F.col("_stop") - 1)).alias("age", "at"),
    )


def accumulate(
    deltas: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    until: Column | None = None,
) -> DataFrame:
    """Convert deltas to running totals for each measure, forward-filling missing time steps."""
    totals = deltas.select(
        *keys, "at", *(running_total(name, keys).alias(name) for name in measures)
    )
    return forward_fill(totals, keys, until).select(*totals.columns)


def active_totals(
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    until: Column | None = None,
) -> DataFrame:
    """Sum measures over active intervals per key and time step, from the key's earliest start."""
    return accumulate(net_changes(intervals, keys, measures), keys, measures, until)
