"""Predicates on cleaned rows, shared to keep definitions consistent across jobs."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywind.vocabulary import KEY_ACTIONS, PLAUSIBLE_WIND_MS


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def first_matching_reason(reasons: Iterable[tuple[str, Column]]) -> Column:
    """Return the name of the first condition a row matches, or null if none match."""
    return F.coalesce(*(F.when(condition, name) for name, condition in reasons))


def is_key_action() -> Column:
    """Check whether the event is a key action, indicating the user gets value from the product."""
    return F.col("event_type").isin(*KEY_ACTIONS)


def is_up() -> Column:
    """Check whether the status is ``up``. Null-safe: a null or unknown status returns false."""
    return F.col("status").eqNullSafe("up")


def is_down() -> Column:
    """Check whether the status is ``down``. Stricter than ``~is_up()``; used to detect outages."""
    return F.col("status").eqNullSafe("down")


def has_plausible_wind() -> Column:
    """Check whether the wind speed is in range. NaN fails, as Spark sorts it above every number."""
    return F.col("wind_speed_ms").between(*PLAUSIBLE_WIND_MS)


def is_ever_active() -> Column:
    """Check whether the subscription period has a start date and a null or later end date."""
    start = F.col("start_date")
    end = F.col("end_date")
    return start.isNotNull() & (end.isNull() | (end > start))


def is_active_on(day: Column) -> Column:
    """Check whether the subscription period covers ``day``. The end is exclusive, or open if null."""
    end = F.col("end_date")
    return (F.col("start_date") <= day) & (end.isNull() | (end > day))
