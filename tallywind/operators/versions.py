"""Deduplication to one row per key.

Both operators use an aggregation instead of a ranking window, so each task shuffles only one
candidate per key, regardless of how many versions or duplicates it reads.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Null sorts lowest and NaN highest."""
    return _select_per_key(df, keys, order_by, F.max)


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Null sorts lowest and NaN highest."""
    return _select_per_key(df, keys, order_by, F.min)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduped = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("chosen")
    )
    return deduped.select(
        *(name if name in keys else f"chosen.{name}" for name in df.columns)
    )
