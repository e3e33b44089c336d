"""Exact lower quantiles: the smallest value whose cumulative share reaches a given percentage.

Spark's built-in exact percentile buffers a group's values in a single task's memory. These
operators use a frequency table instead, with frequencies in the ``count`` column. Shares are
compared using integer arithmetic to avoid rounding errors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantile_candidate(keys: Sequence[str], value: str, percent: int) -> Column:
    """Return ``value`` if it is at or above the group's quantile, otherwise null.

    Take the minimum per group to get the quantile. Null values are ignored. A single task sorts
    each group's distinct values, so use ``bucketed_quantile`` for high-cardinality columns.
    """
    cumulative, total = _cumulative_and_total_counts(keys, value)
    return F.when(cumulative * 100 >= total * percent, F.col(value))


def bucketed_quantile(
    counts: DataFrame, keys: Sequence[str], value: str, percent: int, band_width: int
) -> DataFrame:
    """Compute each group's ``quantile`` of an integer column. Keys and values must not be null.

    Finds the bucket of width ``band_width`` that contains the quantile, then searches only that
    bucket. No task sorts more than one group's buckets or one bucket's values.
    """
    bucketed = counts.select(
        *keys, value, "count", F.floor(F.col(value) / band_width).alias("band")
    )
    cumulative, total = _cumulative_and_total_counts(keys, "band")
    target_bucket = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("count").alias("count"))
        .withColumn("needed", total * percent - (cumulative - F.col("count")) * 100)
        .filter("needed > 0 AND needed <= count * 100")
        .drop("count")
    )
    bucket_cumulative, _ = _cumulative_and_total_counts([*keys, "band"], value)
    return (
        bucketed.join(target_bucket, [*keys, "band"])
        .withColumn(
            "covering", F.when(bucket_cumulative * 100 >= F.col("needed"), F.col(value))
        )
        .groupBy(*keys, "band")
        .agg(F.min("covering").alias("quantile"))
        .drop("band")
    )


def _cumulative_and_total_counts(
    keys: Sequence[str], value: str
) -> tuple[Column, Column]:
    window = Window.partitionBy(*keys).orderBy(value)
    non_null_count = F.sum(F.when(F.isnotnull(value), F.col("count")))
    return (
        non_null_count.over(window.rowsBetween(Window.unboundedPreceding, 0)),
        non_null_count.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    )
