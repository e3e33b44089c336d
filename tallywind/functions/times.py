"""Date and time arithmetic on ``timestamp_ntz`` columns.

Source timestamps are in UTC but carry no time zone. ``date_trunc``, ``unix_timestamp`` and
``timestampdiff`` would convert them using the session time zone, so these expressions avoid those
functions and return the same result in any session.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month", "quarter", "year")
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SECONDS_PER_HOUR = 3600


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain date is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_start(day: Column | str) -> Column:
    """Return the start of the day for a date or timestamp."""
    return F.to_date(day).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(timestamp) + F.hour(timestamp).cast("interval hour")


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the bucket index of ``timestamp``. ``width`` must be a whole number of seconds."""
    seconds, remainder = divmod(width, timedelta(seconds=1))
    if seconds < 1 or remainder:
        raise ValueError(
            f"a slot must be a positive number of whole seconds wide, not {width}"
        )
    return F.floor(
        (_to_column(timestamp) - timestamp_literal(datetime.min)).cast("long") / seconds
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def seconds_to_hours(seconds: Column) -> Column:
    """Convert seconds to fractional hours."""
    return seconds.cast("double") / SECONDS_PER_HOUR


def dates_in_interval(start: Column | str, end: Column | str) -> Column:
    """Return an array of the dates that overlap the non-empty interval ``[start, end)``."""
    return F.sequence(
        F.to_date(start), F.to_date(_to_column(end) - F.lit(timedelta.resolution))
    )


def period_start(day: Column | str, grain: str) -> Column:
    """Truncate ``day`` to its day, week, month, quarter or year. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return F.to_date(day) if grain == "day" else F.trunc(day, grain)


def explode_periods(date_col: str, grains: tuple[str, ...]) -> Column:
    """Explode ``date_col`` into one ``grain, metric_time`` row per grain."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(grain).alias("grain"),
                    period_start(date_col, grain).alias("metric_time"),
                )
                for grain in grains
            )
        )
    )


def month_number(day: Column | str) -> Column:
    """Return the months since the start of year zero, so consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_from_number(number: Column | str) -> Column:
    """Convert a ``month_number`` back to the first date of that month."""
    number = _to_column(number)
    return F.make_date(F.floor(number / 12), number % 12 + 1, F.lit(1))
