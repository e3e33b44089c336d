"""Dimension tables with one row per user, asset or day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.operators.joins import union_all


def dim_user(users: DataFrame) -> DataFrame:
    """Build the user dimension from staged users, with one row per account."""
    return users.select("user_id", "created_at", "country", "signup_channel")


def dim_asset(assets: DataFrame) -> DataFrame:
    """Build the asset dimension from staged assets, with one row per registered asset."""
    return assets.select(
        "asset_id", "asset_type", "region", "installed_at", "capacity_kw"
    )


def dim_time_spine(*daily_facts: DataFrame) -> DataFrame:
    """Build a date spine from the earliest to the latest ``date_day`` in the facts, inclusive."""
    dates = union_all(fact.select("date_day") for fact in daily_facts)
    bounds = dates.agg(
        F.min("date_day").alias("first"), F.max("date_day").alias("last")
    )
    return bounds.select(F.explode(F.sequence("first", "last")).alias("date_day"))
