"""Backfill of daily uptime for late readings that arrived after their day was published."""

import posixpath
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.functions.predicates import is_up
from tallywind.functions.times import day_start, timestamp_literal
from tallywind.sources.feeds import read_feed
from tallywind.sources.files import unique_name
from tallywind.sources.merged import MergedTable
from tallywind.sources.scratch import cached, materialize, scratch_folder
from tallywind.warehouse.staging import stg_telemetry

# Each day's metrics are first published at 06:00 the next day.
PUBLISH_DELAY = timedelta(days=1, hours=6)

KEY = ["asset_id", "date_day"]
UPTIME_SCHEMA = "asset_id string, date_day date, uptime_pct double, downtime_hours bigint, total_hours bigint"


def backfill_uptime_daily(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: date = date.min,
) -> DataFrame:
    """Backfill the ``uptime_daily`` table and return the asset-days with late-arriving readings.

    Upserts the metrics as originally published, then the restated metrics, so the table matches a
    full rebuild. Only days with changed rows are rewritten, so a rerun writes nothing. Days before
    ``first_day`` are not read.
    """
    telemetry = stg_telemetry(
        read_feed(spark, source_dir, "telemetry"), keep=["loaded_at"]
    )
    counts = materialize(
        _reading_counts(telemetry.filter(F.col("ts") >= timestamp_literal(first_day)))
    )
    restated = counts.filter("readings > timely_readings")

    path = posixpath.join(output_dir or scratch_folder(spark), "uptime_daily")
    table = MergedTable(spark, path, UPTIME_SCHEMA, "date_day")
    published = _compute_uptime(
        counts.filter("timely_readings > 0"), "timely_up", "timely_readings"
    )
    for metrics in (published, _compute_uptime(restated, "up", "readings")):
        _upsert_uptime(table, metrics, first_day)

    return restated.selectExpr(
        *KEY,
        "timely_readings AS published_hours",
        "try_divide(timely_up, timely_readings) AS published_uptime_pct",
        "readings AS total_hours",
        "up / readings AS uptime_pct",
    )


def _reading_counts(telemetry: DataFrame) -> DataFrame:
    is_on_time = F.col("loaded_at") <= day_start("ts") + F.lit(PUBLISH_DELAY)
    return telemetry.groupBy("asset_id", F.to_date("ts").alias("date_day")).agg(
        F.count("*").alias("readings"),
        F.count_if(is_up()).alias("up"),
        F.count_if(is_on_time).alias("timely_readings"),
        F.count_if(is_on_time & is_up()).alias("timely_up"),
    )


def _compute_uptime(counts: DataFrame, up_col: str, total_col: str) -> DataFrame:
    return counts.selectExpr(
        *KEY,
        f"{up_col} / {total_col} AS uptime_pct",
        f"{total_col} - {up_col} AS downtime_hours",
        f"{total_col} AS total_hours",
    )


def _upsert_uptime(table: MergedTable, metrics: DataFrame, first_day: date) -> None:
    """Upsert metrics that are new or based on more readings than the stored row."""
    table.recover()
    recent = table.read().filter(
        F.col("date_day") >= F.to_date(timestamp_literal(first_day))
    )
    stored = recent.select(*KEY, F.col("total_hours").alias("stored_hours"))
    updates = metrics.join(stored, KEY, "left").filter(
        "total_hours > coalesce(stored_hours, 0)"
    )
    with cached(updates.drop("stored_hours")) as changes:
        table.merge(unique_name(), changes, _merge_asset_days)


def _merge_asset_days(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return stored.join(changes, KEY, "left_anti").unionByName(changes)
