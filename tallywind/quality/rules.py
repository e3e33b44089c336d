"""Data quality check definitions. ``audit`` evaluates them and counts the failures."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from tallywind.operators import checks

# Placeholder column name for checks that span multiple columns.
WHOLE_ROW = "*"


@dataclass(frozen=True)
class Check:
    """Base class holding the name and column that identify a check in reports."""

    name: str
    column: str

    def __str__(self) -> str:
        return self.name if self.column == WHOLE_ROW else f"{self.name}:{self.column}"


@dataclass(frozen=True)
class RowCheck(Check):
    """Row-level check: one failure per row where ``condition(*arguments)`` is true."""

    condition: Callable[..., Column]
    arguments: tuple

    def violated(self) -> Column:
        """Return a boolean column that is true for failing rows."""
        return self.condition(*self.arguments)


@dataclass(frozen=True)
class ValueCheck(Check):
    """Accepted values check: one failure per distinct value not in ``accepted``."""

    accepted: Sequence


@dataclass(frozen=True)
class KeyCheck(Check):
    """Uniqueness check: one failure per duplicated ``key``."""

    key: tuple[str, ...]
    nulls_pass: bool


@dataclass(frozen=True)
class ParentCheck(Check):
    """Foreign key check: one failure per row with no match in the same column of ``parent``."""

    parent: str


def not_null(*columns: str) -> list[Check]:
    """Build a not-null check for each column."""
    return [
        RowCheck("not_null", name, checks.is_missing, ((name,),)) for name in columns
    ]


def unique(column: str) -> Check:
    """Build a uniqueness check for a single column, ignoring nulls."""
    return KeyCheck("unique", column, (column,), nulls_pass=True)


def unique_grain(*columns: str) -> Check:
    """Build a uniqueness check for a composite key, treating nulls as equal."""
    return KeyCheck("unique_grain", WHOLE_ROW, columns, nulls_pass=False)


def accepted_values(column: str, values: Sequence) -> Check:
    """Build a check that the column contains only the given values."""
    return ValueCheck("accepted_values", column, tuple(values))


def exists_in(column: str, parent: str) -> Check:
    """Build a referential integrity check against the parent table."""
    return ParentCheck("relationships", column, parent)


def in_range(*columns: str, low: float = 0, high: float = 1) -> Check:
    """Build a check that all the columns are between ``low`` and ``high``, inclusive."""
    return RowCheck("range", WHOLE_ROW, checks.is_outside, (columns, low, high))


def non_negative(*columns: str) -> Check:
    """Build a check that none of the columns is negative."""
    return RowCheck("non_negative", WHOLE_ROW, checks.is_negative, (columns,))


def ends_after_start(start_col: str, end_col: str) -> Check:
    """Build a check that every interval ends strictly after it starts."""
    return RowCheck(
        "interval_order", WHOLE_ROW, checks.is_out_of_order, (start_col, end_col)
    )
