"""Find the rows, values and keys that cause the failures counted by an audit."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.functions.predicates import any_of
from tallywind.operators.checks import (
    check_accepted_values,
    check_unique,
    check_unique_grain,
    mark_orphans,
)
from tallywind.operators.joins import union_all
from tallywind.quality.rules import Check, KeyCheck, ParentCheck, RowCheck, ValueCheck


def failures(
    df: DataFrame, checks: Sequence[Check], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a row per failure with ``check_name``, ``column_name``, ``n`` and the table's columns.

    Row-level checks share one scan and return the full row once per failed check, with ``n`` set
    to 1. Value and key checks populate only their own columns, with the row count in ``n``.
    """
    flagged_df, violations = df, {}
    failure_dfs = [
        df.limit(0).select(*_name(Check("", "")), F.lit(1).cast("long").alias("n"), "*")
    ]
    for check in checks:
        if isinstance(check, RowCheck):
            violations[check] = check.violated()
        elif isinstance(check, ParentCheck):
            flag_column = f"{check.column}_is_orphan"
            flagged_df = mark_orphans(
                flagged_df, check.column, parents[check.parent], flag_column
            )
            violations[check] = F.col(flag_column)
        else:
            failure_dfs.append(
                _find_duplicate_keys(df, check).select(*_name(check), "*")
            )
    if violations:
        failed_checks = (
            F.when(violated, F.struct(*_name(check)))
            for check, violated in violations.items()
        )
        exploded_failures = F.inline(F.array_compact(F.array(*failed_checks)))
        invalid_df = flagged_df.filter(any_of(violations.values()))
        failure_dfs.append(
            invalid_df.select(exploded_failures, F.lit(1).alias("n"), *df.columns)
        )
    return union_all(failure_dfs)


def _name(check: Check) -> list[Column]:
    return [
        F.lit(check.name).alias("check_name"),
        F.lit(check.column).alias("column_name"),
    ]


def _find_duplicate_keys(df: DataFrame, check: ValueCheck | KeyCheck) -> DataFrame:
    if isinstance(check, ValueCheck):
        return check_accepted_values(df, check.column, check.accepted)
    if check.nulls_pass:
        return check_unique(df, check.column)
    return check_unique_grain(df, check.key)
