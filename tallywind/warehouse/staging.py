"""Staging models that clean raw feeds row by row, without shuffling or deduplicating.

The ``keep`` parameter lists extra raw columns to pass through, such as ``loaded_at``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.functions.text import normalize_label
from tallywind.sources.feeds import ARRIVAL_COLUMN, SCHEMAS
from tallywind.vocabulary import EVENT_TYPE_PLACEHOLDERS, EVENT_TYPES


def _as_int(column: str) -> Column:
    return F.col(column).cast("int")


def _is_known_event_type(column: str) -> Column:
    """Check whether the raw value is already a known event type.

    This fast path covers nearly all events and is several times cheaper than normalizing.
    """
    return F.col(column).isin(*EVENT_TYPES)


def _clean_event_type(column: str) -> Column:
    return F.when(_is_known_event_type(column), F.col(column)).otherwise(
        normalize_label(column)
    )


# Column conversions applied to each feed during staging. Other columns pass through unchanged.
CONVERSIONS: dict[str, dict[str, Callable[[str], Column]]] = {
    "users": {"country": F.upper, "signup_channel": F.lower},
    "subscriptions": {
        "plan_id": F.lower,
        "start_date": F.to_date,
        "end_date": F.to_date,
        "billing_period": F.lower,
        "price_gbp": _as_int,
    },
    "events": {"event_type": _clean_event_type},
    "assets": {
        "asset_type": F.lower,
        "region": F.lower,
        "installed_at": F.to_date,
        "capacity_kw": _as_int,
    },
    "telemetry": {"status": F.lower},
    "incidents": {"duration_hours": _as_int, "severity": F.lower, "cause": F.lower},
    "plan_changes": {"plan_id": F.lower, "change_date": F.to_date},
}


def staged_columns(feed: str) -> list[str]:
    """Return the column names of a feed's staging model."""
    return [name for name in SCHEMAS[feed] if name != ARRIVAL_COLUMN]


def standardise(
    raw_df: DataFrame, feed: str, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Apply a feed's case normalization and type casts without dropping any rows."""
    converters = CONVERSIONS[feed]
    columns = [
        converters[name](name).alias(name) if name in converters else name
        for name in staged_columns(feed)
    ]
    return raw_df.select(*columns, *keep)


def has_usable_type() -> Column:
    """Check that the normalized event type is not empty or a placeholder. Null types yield null."""
    return _is_known_event_type("event_type") | ~normalize_label("event_type").isin(
        *EVENT_TYPE_PLACEHOLDERS
    )


def stg_users(users: DataFrame) -> DataFrame:
    """Stage all users, uppercasing the country and lowercasing the signup channel."""
    return standardise(users, "users")


def stg_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Stage all subscription periods with lowercase labels, calendar dates and integer GBP prices."""
    return standardise(subscriptions, "subscriptions")


def stg_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage events that have an ID and a usable event type.

    Events with an unknown type, a null user or a null timestamp are retained.
    """
    return standardise(
        events.filter(F.isnotnull("event_id") & has_usable_type()), "events", keep
    )


def stg_assets(assets: DataFrame) -> DataFrame:
    """Stage assets that have an ID, lowercasing labels and casting ``installed_at`` to a date."""
    return standardise(assets, "assets").filter("asset_id IS NOT NULL")


def stg_telemetry(telemetry: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage readings that have an asset ID and timestamp, lowercasing the status."""
    return standardise(telemetry, "telemetry", keep).filter(
        _not_null_predicate("asset_id", "ts")
    )


def stg_incidents(incidents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage closed ticket versions that have incident and asset IDs. Durations are not recomputed."""
    has_required_fields = _not_null_predicate(
        "incident_id", "asset_id", "start_ts", "end_ts"
    )
    return standardise(incidents, "incidents", keep).filter(has_required_fields)


def stg_plan_changes(plan_changes: DataFrame) -> DataFrame:
    """Stage plan change requests, including duplicates, with a lowercase plan and calendar date."""
    return standardise(plan_changes, "plan_changes")


def _not_null_predicate(*columns: str) -> str:
    """Build a not-null predicate that, unlike ``dropna``, is pushed down to the Parquet reader."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)
