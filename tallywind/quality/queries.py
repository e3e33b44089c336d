"""Checks and profiles of the raw feeds in a source directory, before any cleaning.

Each check returns its violations, so an empty result means that it passes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.functions.times import day_start
from tallywind.operators import checks
from tallywind.operators.joins import union_all
from tallywind.quality import profiling
from tallywind.quality.rules import ValueCheck
from tallywind.sources.feeds import WAREHOUSE_FEEDS, id_column, read_feed, read_feeds
from tallywind.vocabulary import PLAUSIBLE_WIND_MS
from tallywind.warehouse.catalog import MODELS
from tallywind.warehouse.staging import staged_columns, standardise

REQUIRED_COLUMNS = {
    "users": ["user_id", "created_at", "signup_channel"],
    "subscriptions": ["subscription_id", "user_id", "plan_id", "start_date"],
    "events": staged_columns("events"),
    "assets": ["asset_id", "asset_type", "region", "capacity_kw"],
    "telemetry": ["asset_id", "ts", "status"],
    "incidents": staged_columns("incidents"),
}
FEEDS_WITH_IDS = ("users", "subscriptions", "events", "assets", "incidents")
PARENT_FEEDS = {
    "events": "users",
    "subscriptions": "users",
    "telemetry": "assets",
    "incidents": "assets",
}
NON_NEGATIVE_COLUMNS = {
    "subscriptions": "price_gbp",
    "assets": "capacity_kw",
    "incidents": "duration_hours",
    "telemetry": "wind_speed_ms",
}
# The event time at which a record is complete. Arrival delay is measured from it.
EVENT_TIME_COLUMNS = {"events": "event_ts", "telemetry": "ts", "incidents": "end_ts"}


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return source rows with a null in a required column, once per null column."""
    feeds = read_feeds(spark, source_dir, REQUIRED_COLUMNS, arrival=False)
    return union_all(
        checks.check_not_null(df, *REQUIRED_COLUMNS[feed]).select(
            _table_name(feed), "column_name", _row_id(feed)
        )
        for feed, df in feeds.items()
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the duplicate ids in each source, with their row counts."""
    return union_all(
        checks.check_unique(df, id_column(feed)).select(
            _table_name(feed), F.col(id_column(feed)).alias("id_value"), "n"
        )
        for feed, df in read_feeds(
            spark, source_dir, FEEDS_WITH_IDS, arrival=False
        ).items()
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return categorical values that are still invalid after standardisation, with their counts."""
    return union_all(
        checks.check_accepted_values(
            standardise(df, feed), check.column, check.accepted
        ).select(
            _table_name(feed),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("bad_value"),
            "n",
        )
        for feed, df in read_feeds(
            spark, source_dir, WAREHOUSE_FEEDS, arrival=False
        ).items()
        for check in MODELS[f"stg_{feed}"].checks
        if isinstance(check, ValueCheck)
    )


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orphan rows whose user or asset is missing from the parent feed."""
    feeds = read_feeds(spark, source_dir, WAREHOUSE_FEEDS, arrival=False)
    return union_all(
        checks.check_relationships(
            feeds[child], id_column(parent), feeds[parent]
        ).select(
            _table_name(child),
            F.col(id_column(parent)).alias("missing_id"),
            F.col(WAREHOUSE_FEEDS[child]).alias("row_ts"),
        )
        for child, parent in PARENT_FEEDS.items()
    )


def check_unique_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate ``(asset_id, ts)`` keys in the telemetry feed."""
    telemetry = read_feed(spark, source_dir, "telemetry", arrival=False)
    return checks.check_unique_grain(telemetry, ["asset_id", "ts"])


def check_range(
    spark: SparkSession,
    source_dir: str,
    low: float = PLAUSIBLE_WIND_MS[0],
    high: float = PLAUSIBLE_WIND_MS[1],
) -> DataFrame:
    """Return readings whose wind speed is NaN or outside the inclusive range."""
    telemetry = read_feed(spark, source_dir, "telemetry", arrival=False)
    out_of_range_df = checks.check_range(telemetry, ["wind_speed_ms"], low, high)
    return out_of_range_df.select("asset_id", "ts", "wind_speed_ms")


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return negative prices, capacities, durations and wind speeds."""
    feeds = read_feeds(spark, source_dir, NON_NEGATIVE_COLUMNS, arrival=False)
    return union_all(
        checks.check_non_negative(feeds[feed], [column]).select(
            _table_name(feed),
            F.lit(column).alias("column_name"),
            _row_id(feed),
            F.col(column).cast("double").alias("bad_value"),
        )
        for feed, column in NON_NEGATIVE_COLUMNS.items()
    )


def check_interval_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return incidents and whole-day subscription periods that do not end after they start."""
    feeds = read_feeds(spark, source_dir, ["incidents", "subscriptions"], arrival=False)
    incidents = feeds["incidents"].select(
        _table_name("incidents"), _row_id("incidents"), "start_ts", "end_ts"
    )
    periods = feeds["subscriptions"].select(
        _table_name("subscriptions"),
        _row_id("subscriptions"),
        day_start("start_date").alias("start_ts"),
        day_start("end_date").alias("end_ts"),
    )
    return checks.check_interval_order(
        incidents.unionByName(periods), "start_ts", "end_ts"
    )


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and maximum string length of every source column."""
    feeds = read_feeds(spark, source_dir, WAREHOUSE_FEEDS)
    return profiling.profile_tables({f"raw_{feed}": df for feed, df in feeds.items()})


def feed_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise delays per feed and load day, showing how far back late data can change metrics."""
    delays = union_all(
        profiling.arrival_delays(df, EVENT_TIME_COLUMNS[feed]).select(
            _table_name(feed), "*"
        )
        for feed, df in read_feeds(spark, source_dir, EVENT_TIME_COLUMNS).items()
    )
    return profiling.summarise_delays(delays, ["table_name", "load_day"])


def _table_name(feed: str) -> Column:
    return F.lit(f"raw_{feed}").alias("table_name")


def _row_id(feed: str) -> Column:
    return F.col(id_column(feed)).alias("row_id")
