"""Data quality checks. Each returns its violations, so an empty result means it passed.

Nulls pass every check except ``check_not_null`` and ``check_unique_grain``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.functions.predicates import any_of
from tallywind.operators.dealing import repartition_by_input_size
from tallywind.operators.joins import fits_broadcast, lookup
from tallywind.sources.scratch import materialize
from tallywind.sources.tables import estimated_bytes

MAX_BROADCAST_ORPHAN_BYTES = 8 * 2**20


def is_missing(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return any_of(F.isnull(column) for column in columns)


def is_unlisted(column: str, values: Sequence) -> Column:
    """Return whether the value is not in ``values``. Strings must match exactly."""
    return ~F.col(column).isin(*values)


def is_outside(columns: Sequence[str], low: float, high: float) -> Column:
    """Return whether any of the columns is NaN or outside the inclusive range."""
    return any_of(~F.col(column).between(low, high) for column in columns)


def is_negative(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is negative."""
    return any_of(F.col(column) < 0 for column in columns)


def is_out_of_order(start: str, end: str) -> Column:
    """Return whether the interval ends at or before its start."""
    return F.col(end) <= F.col(start)


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null in ``columns``, with the null column in ``column_name``."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    return df.filter(is_missing(columns)).withColumn(
        "column_name", F.explode(null_columns)
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its row count ``n``."""
    return check_unique_grain(df.filter(F.isnotnull(column)), [column])


def check_unique_grain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicated key with its row count ``n``. Nulls are treated as equal."""
    return _count_by_columns(
        repartition_by_input_size(df.select(*columns), columns), columns
    ).filter("n > 1")


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return each value that is not in ``values`` with its row count ``n``."""
    return _count_by_columns(df.filter(is_unlisted(column, values)), [column])


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, field: str | None = None
) -> DataFrame:
    """Return child rows whose foreign key is not in the parent's ``field`` (default ``column``)."""
    parent_keys = parent.select(F.col(field or column).alias(column))
    return (
        mark_orphans(child, column, parent_keys, "_orphan")
        .filter("_orphan")
        .select(*child.columns)
    )


def mark_orphans(
    child: DataFrame, column: str, parent: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for rows whose non-null key is missing from the parent's ``column``.

    If the parent is too large to broadcast, only the child's distinct keys are shuffled for the
    anti join. There are usually few enough orphan keys to broadcast, which avoids shuffling the
    child rows.
    """
    parent_keys = parent.select(column)
    if fits_broadcast(parent_keys):
        valid_keys = parent_keys.distinct().withColumn(flag_col, F.lit(False))
        joined = lookup(child, valid_keys, [column], "left")
        return joined.withColumn(flag_col, F.coalesce(flag_col, F.isnotnull(column)))
    orphan_keys = materialize(
        child.select(column).distinct().join(parent_keys, column, "left_anti")
    )
    flagged_keys = orphan_keys.withColumn(flag_col, F.lit(True))
    if estimated_bytes(orphan_keys) <= MAX_BROADCAST_ORPHAN_BYTES:
        joined = child.join(F.broadcast(flagged_keys), column, "left")
    else:
        joined = lookup(child, flagged_keys, [column], "left")
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def check_range(
    df: DataFrame, columns: Sequence[str], low: float = 0, high: float = 1
) -> DataFrame:
    """Return rows where any of the columns is NaN or outside the inclusive range."""
    return df.filter(is_outside(columns, low, high))


def check_non_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows where any of the columns is negative."""
    return df.filter(is_negative(columns))


def check_interval_order(df: DataFrame, start: str, end: str) -> DataFrame:
    """Return rows where ``end`` is at or before ``start``."""
    return df.filter(is_out_of_order(start, end))


def _count_by_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("n"))
