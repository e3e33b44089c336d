"""Load newly delivered files into tables incrementally, without a full rebuild.

A run reads only the files not yet merged into its table, and reads them once. Their rows are
merged in batches, each covering a range of arrival times.
"""

import posixpath
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.defaults import BATCH_CUTOFFS
from tallywind.fleet.tickets import current_incidents
from tallywind.functions.times import timestamp_literal
from tallywind.operators.versions import greatest_per_key
from tallywind.sources.deliveries import unmerged_deliveries
from tallywind.sources.feeds import resolve_feed_path, read_feed_files
from tallywind.sources.merged import Combine, MergedTable
from tallywind.sources.scratch import cached, scratch_folder
from tallywind.sources.tables import with_day
from tallywind.warehouse.facts import usage_by_day
from tallywind.warehouse.staging import stg_events, stg_incidents, stg_telemetry

PASSTHROUGH_COLUMNS = ("loaded_at", "batch")

USAGE_COUNTS = ("event_count", "create_alert_count", "export_report_count")
USAGE_SCHEMA = """
    user_id string, date_day date, event_count bigint, create_alert_count bigint,
    export_report_count bigint, last_loaded_at timestamp_ntz
"""
TELEMETRY_SCHEMA = """
    asset_id string, ts timestamp_ntz, status string, wind_speed_ms double,
    loaded_at timestamp_ntz, date_day date
"""
INCIDENTS_SCHEMA = """
    incident_id string, asset_id string, start_ts timestamp_ntz, end_ts timestamp_ntz,
    duration_hours int, severity string, cause string, loaded_at timestamp_ntz, start_week date
"""


class _LoadSpec(NamedTuple):
    """Specification for transforming a raw feed into ``changes`` and merging them into a table.

    ``restate`` is required when ``combine`` is not idempotent and would double-count replayed rows.
    """

    feed: str
    table: str
    schema: str
    partition: str
    changes: Callable[[DataFrame], DataFrame]
    combine: Combine
    superseded: Combine | None = None
    restate: Combine | None = None

    def run(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None,
        cuts: Sequence[datetime],
    ) -> DataFrame:
        table_path = posixpath.join(output_dir or scratch_folder(spark), self.table)
        table = MergedTable(spark, table_path, self.schema, self.partition)
        table.recover()
        feed_path = resolve_feed_path(spark, source_dir, self.feed)
        for delivery in unmerged_deliveries(spark, feed_path, table_path, cuts):
            raw_df = read_feed_files(
                spark, [file.path for file in delivery.files], self.feed
            )
            cutoff_flags = (
                (F.col("loaded_at") >= timestamp_literal(cutoff)).cast("int")
                for cutoff in delivery.cuts
            )
            batched_df = raw_df.withColumn(
                "batch", F.coalesce(sum(cutoff_flags, F.lit(0)), F.lit(0))
            )
            is_full_refresh = delivery.restates and self.restate
            merge_args = (
                (self.restate, _select_all)
                if is_full_refresh
                else (self.combine, self.superseded)
            )
            with cached(self.changes(batched_df)) as changes_df:
                for batch_id in range(len(delivery.cuts) + 1):
                    batch_df = changes_df.filter(F.col("batch") == batch_id).drop(
                        "batch"
                    )
                    table.merge(f"{delivery.name}-{batch_id}", batch_df, *merge_args)
        return table.read()


def merge_usage_daily(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = BATCH_CUTOFFS,
) -> DataFrame:
    """Merge new events into ``usage_daily`` and return the table.

    Late-arriving events count towards their event date. If a previously merged file is rewritten,
    the whole feed is re-aggregated, unless that would lose events.
    """
    spec = _LoadSpec(
        "events",
        "usage_daily",
        USAGE_SCHEMA,
        "date_day",
        _prepare_usage,
        _merge_usage,
        restate=_replace_usage,
    )
    return spec.run(spark, source_dir, output_dir, cuts)


def upsert_telemetry(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert readings into ``current_telemetry`` by asset and timestamp, and return the table.

    The most recently loaded row is kept, so a correction replaces the entire previous reading.
    """
    spec = _LoadSpec(
        "telemetry",
        "current_telemetry",
        TELEMETRY_SCHEMA,
        "date_day",
        _prepare_readings,
        _merge_latest_readings,
    )
    return spec.run(spark, source_dir, output_dir, cuts).drop("date_day")


def upsert_incidents(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert each closed ticket's latest version into ``current_incidents`` and return the table.

    A revision can move a ticket to another week, so the partitions holding its previous version
    are rewritten too. Finding them scans only the ID column.
    """
    spec = _LoadSpec(
        "incidents",
        "current_incidents",
        INCIDENTS_SCHEMA,
        "start_week",
        _prepare_ticket_versions,
        lambda stored, versions: current_incidents(stored.unionByName(versions)),
        _select_revised_tickets,
    )
    return spec.run(spark, source_dir, output_dir, cuts).drop("start_week")


def _select_all(stored: DataFrame, _: DataFrame) -> DataFrame:
    return stored


def _prepare_usage(events: DataFrame) -> DataFrame:
    last_loaded_at = F.max("loaded_at").alias("last_loaded_at")
    return usage_by_day(
        stg_events(events, PASSTHROUGH_COLUMNS), last_loaded_at, more_keys=["batch"]
    )


def _prepare_readings(telemetry: DataFrame) -> DataFrame:
    return with_day(stg_telemetry(telemetry, PASSTHROUGH_COLUMNS), "ts")


def _prepare_ticket_versions(incidents: DataFrame) -> DataFrame:
    return stg_incidents(incidents, PASSTHROUGH_COLUMNS).withColumn(
        "start_week", F.trunc("start_ts", "week")
    )


def _merge_usage(stored: DataFrame, usage: DataFrame) -> DataFrame:
    return (
        stored.unionByName(usage)
        .groupBy("user_id", "date_day")
        .agg(
            *(F.sum(name).alias(name) for name in USAGE_COUNTS),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )


def _replace_usage(stored: DataFrame, usage: DataFrame) -> DataFrame:
    count_deltas_df = _merge_usage(
        stored.withColumn("event_count", -F.col("event_count")), usage
    )
    if not count_deltas_df.filter("event_count < 0").isEmpty():
        raise ValueError(
            "a merged file was rewritten, and the feed no longer has all merged events"
        )
    return usage


def _merge_latest_readings(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    readings_df = stored.unionByName(deliveries)
    # Spark sorts on an 8-byte prefix of the first key, where timestamps differ more than IDs.
    return greatest_per_key(
        readings_df, ["ts", "asset_id"], ["loaded_at", "status", "wind_speed_ms"]
    )


def _select_revised_tickets(stored: DataFrame, versions: DataFrame) -> DataFrame:
    return stored.join(
        versions.select("incident_id").distinct(), "incident_id", "left_semi"
    )
