"""Schemas for the raw feeds, and readers that enforce them."""

import posixpath
from collections.abc import Collection, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.session import run_together
from tallywind.sources.files import Files
from tallywind.sources.listing import file_paths, group_by_schema, escape_globs
from tallywind.sources.tables import read_saved_schema, create_small_df

TIMESTAMP_TYPE = "timestamp_ntz"

SCHEMAS = {
    "users": {
        "user_id": "string",
        "created_at": TIMESTAMP_TYPE,
        "country": "string",
        "signup_channel": "string",
    },
    "subscriptions": {
        "subscription_id": "string",
        "user_id": "string",
        "plan_id": "string",
        "start_date": TIMESTAMP_TYPE,
        "end_date": TIMESTAMP_TYPE,
        "billing_period": "string",
        "price_gbp": "bigint",
    },
    "events": {
        "event_id": "string",
        "user_id": "string",
        "event_type": "string",
        "event_ts": TIMESTAMP_TYPE,
        "loaded_at": TIMESTAMP_TYPE,
    },
    "assets": {
        "asset_id": "string",
        "asset_type": "string",
        "region": "string",
        "installed_at": TIMESTAMP_TYPE,
        "capacity_kw": "bigint",
    },
    "telemetry": {
        "asset_id": "string",
        "ts": TIMESTAMP_TYPE,
        "status": "string",
        "wind_speed_ms": "double",
        "loaded_at": TIMESTAMP_TYPE,
    },
    "incidents": {
        "incident_id": "string",
        "asset_id": "string",
        "start_ts": TIMESTAMP_TYPE,
        "end_ts": TIMESTAMP_TYPE,
        "duration_hours": "bigint",
        "severity": "string",
        "cause": "string",
        "loaded_at": TIMESTAMP_TYPE,
    },
    "plan_changes": {
        "new_subscription_id": "string",
        "old_subscription_id": "string",
        "plan_id": "string",
        "change_date": TIMESTAMP_TYPE,
    },
    "plan_prices": {
        "plan_id": "string",
        "billing_period": "string",
        "price_gbp": "bigint",
    },
    "adjustments": {
        "adjustment_id": "bigint",
        "user_id": "string",
        "subscription_id": "string",
        "asset_id": "string",
        "effective_date": TIMESTAMP_TYPE,
    },
}

# The six source feeds of the warehouse, each mapped to its event-time column.
WAREHOUSE_FEEDS = {
    "users": "created_at",
    "subscriptions": "start_date",
    "events": "event_ts",
    "assets": "installed_at",
    "telemetry": "ts",
    "incidents": "start_ts",
}

ARRIVAL_COLUMN = "loaded_at"
NANOSECONDS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"

# Row provenance columns, each mapped to its data type and source ``_metadata`` field.
ORIGIN_COLUMNS = {
    "source_file": ("string", "file_path"),
    "source_row": ("bigint", "row_index"),
}

# File or directory name templates for a feed, in order of preference.
FILE_NAMES = ("raw_{}.parquet", "raw_{}", "{}.parquet", "{}")


class SchemaError(ValueError):
    """Raised when a feed is missing columns from its declared schema."""


def id_column(feed: str) -> str:
    """Return the feed's entity ID column, which is the first in its schema."""
    return next(iter(SCHEMAS[feed]))


def ddl(feed: str) -> str:
    """Return the feed's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[feed].items())


def resolve_feed_path(spark: SparkSession, folder: str, feed: str) -> str:
    """Return the path of the Parquet file or directory for ``feed``, whether raw or landed."""
    fs = Files(spark, folder)
    for template in FILE_NAMES:
        path = posixpath.join(folder, template.format(feed))
        if fs.exists(path):
            return path
    raise FileNotFoundError(f"{folder} holds no {feed} table")


def read_feed(
    spark: SparkSession, folder: str, feed: str, arrival: bool = True
) -> DataFrame:
    """Read a feed with its declared schema, raising ``SchemaError`` if a column is missing.

    Timestamps may be stored in nanoseconds, as pandas writes them. Spark can only read those as
    integers, and only with a session setting that this function enables.

    With ``arrival=False`` the arrival time is neither required nor returned, which supports
    extracts that never recorded it. Validation uses the merged schema, so a column missing from
    only some files is null for their rows. Jobs that persist their input use ``read_verified``
    instead.
    """
    spark.conf.set(NANOSECONDS_SETTING, "true")
    path = resolve_feed_path(spark, folder, feed)
    if not read_saved_schema(spark, path):
        try:
            df = spark.read.option("mergeSchema", True).parquet(path)
            return _conform_to_schema(df, _declared_columns(feed, arrival), path)
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
    return read_verified(spark, folder, feed, arrival)


def read_verified(
    spark: SparkSession,
    folder: str,
    feed: str,
    arrival: bool = True,
    origin: bool = False,
) -> DataFrame:
    """Read an entire feed, validating each file's schema as ``read_feed_files`` does.

    Landed feeds were validated on ingestion, so they are read with their saved schema.
    """
    path = resolve_feed_path(spark, folder, feed)
    if schema := read_saved_schema(spark, path):
        df = spark.read.schema(schema).parquet(path)
        return _conform_to_schema(df, _declared_columns(feed, arrival), path, origin)
    return read_feed_files(spark, file_paths(spark, path), feed, arrival, origin)


def read_feed_files(
    spark: SparkSession,
    paths: Sequence[str],
    feed: str,
    arrival: bool = True,
    origin: bool = False,
) -> DataFrame:
    """Read the given feed files, raising ``SchemaError`` if any is missing a declared column.

    Column types may differ between files, for example after an upstream format change. With
    ``origin=True`` the result includes the ``source_file`` and ``source_row`` provenance columns.
    """
    spark.conf.set(NANOSECONDS_SETTING, "true")
    expected_types = _declared_columns(feed, arrival)
    if not paths:
        column_types = expected_types | {
            name: dtype for name, (dtype, _) in ORIGIN_COLUMNS.items() if origin
        }
        return create_small_df(
            spark, [], ", ".join(map(" ".join, column_types.items()))
        )
    dfs = (
        _conform_to_schema(
            spark.read.parquet(*escape_globs(group)), expected_types, group[0], origin
        )
        for group in group_by_schema(spark, paths)
    )
    return reduce(lambda acc, df: acc.union(df), dfs)


def read_feeds(
    spark: SparkSession, folder: str, feeds: Collection[str], arrival: bool = True
) -> dict[str, DataFrame]:
    """Read several feeds by name, running file listing and schema inference concurrently."""
    dfs = run_together(
        spark, lambda feed: read_feed(spark, folder, feed, arrival), feeds
    )
    return dict(zip(feeds, dfs, strict=True))


def _declared_columns(feed: str, arrival: bool) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in SCHEMAS[feed].items()
        if arrival or name != ARRIVAL_COLUMN
    }


def _conform_to_schema(
    df: DataFrame, expected_types: dict[str, str], path: str, origin: bool = False
) -> DataFrame:
    actual_types = dict(df.dtypes)
    missing = [name for name in expected_types if name not in actual_types]
    if missing:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing)}")
    columns = [
        (
            name
            if actual_types[name] == dtype
            else _cast_column(name, actual_types[name], dtype).alias(name)
        )
        for name, dtype in expected_types.items()
    ]
    if origin:
        columns += [
            F.col(f"_metadata.{field}").alias(name)
            for name, (_, field) in ORIGIN_COLUMNS.items()
        ]
    return df.select(*columns)


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if target_type == TIMESTAMP_TYPE and source_type == "bigint":
        return _from_micros(f"({name} - pmod({name}, 1000)) div 1000")
    if target_type == TIMESTAMP_TYPE and source_type == "timestamp":
        return _from_micros(f"unix_micros({name})")
    if target_type == "bigint" and source_type.startswith(
        ("double", "float", "decimal")
    ):
        return F.round(name).cast(target_type)
    return F.col(name).cast(target_type)


def _from_micros(micros: str) -> Column:
    return F.expr(
        f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )
