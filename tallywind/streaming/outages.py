"""Streaming jobs that derive outages and incident evidence from ``down`` readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.fleet.outages import intervals_to_outages, find_downtime_intervals
from tallywind.functions.predicates import is_down
from tallywind.functions.times import (
    HOUR,
    MINUTE,
    hour_start,
    time_bucket,
    timestamp_literal,
)
from tallywind.operators.intervals import merge_intervals
from tallywind.operators.joins import lookup, union_all
from tallywind.sources.scratch import cached
from tallywind.streaming.runner import CATCH_UP, Pace, StreamJob
from tallywind.warehouse.staging import stg_incidents, stg_telemetry

OUTAGES_SCHEMA = """
    asset_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, duration_hours int, end_week date
"""
TICKETS_SCHEMA = (
    "incident_id string, asset_id string, start_ts timestamp_ntz, end_ts timestamp_ntz"
)
READINGS_SCHEMA = "asset_id string, ts timestamp_ntz"
EVIDENCE_SCHEMA = "incident_id string, asset_id string, ts timestamp_ntz"


def stream_outages(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    min_hours: int = 2,
) -> DataFrame:
    """Maintain the ``outages`` table and return outages lasting at least ``min_hours``.

    Shorter outages are also stored, because a late-arriving reading can extend one or merge two.
    A batch only affects outages that end at or after its earliest reading, so older weekly
    partitions are skipped.
    """
    job = StreamJob(spark, "outages", source_dir, output_dir, pace)
    table = job.merged_table("outages", OUTAGES_SCHEMA, "end_week")

    def process_batch(batch_id: int, raw_df: DataFrame) -> None:
        with cached(
            _to_outage_rows(find_downtime_intervals(stg_telemetry(raw_df)))
        ) as new_outages:
            table.merge(
                str(batch_id), new_outages, _merge_outages, _select_mergeable_outages
            )

    job.run(["telemetry"], process_batch)
    return table.read().drop("end_week").filter(F.col("duration_hours") >= min_hours)


def stream_incident_evidence(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return ``incident_evidence``, the down readings in each ticket's time range.

    Either side of the join can arrive arbitrarily late, so both are persisted in state tables.
    Each batch joins new ticket versions to all readings in their time range, and new readings to
    ticket versions from earlier batches.
    """
    job = StreamJob(spark, "incident_evidence", source_dir, output_dir, pace)
    tickets = job.appended_table("seen_tickets", TICKETS_SCHEMA, "end_ts")
    readings = job.appended_table("seen_down_readings", READINGS_SCHEMA, "ts")
    evidence = job.appended_table("incident_evidence", EVIDENCE_SCHEMA, "ts")

    def process_batch(
        batch_id: int, incidents: DataFrame, telemetry: DataFrame
    ) -> None:
        ticket_versions = stg_incidents(incidents).filter("end_ts > start_ts")
        new_tickets = tickets.append_new(batch_id, ticket_versions)
        with cached(
            stg_telemetry(telemetry).filter(is_down()).select("asset_id", "ts")
        ) as down_readings:
            new_readings = readings.append_new(batch_id, down_readings)
        min_start_ts, max_end_ts = new_tickets.agg(
            F.min("start_ts"), F.max("end_ts")
        ).first()
        (min_reading_ts,) = new_readings.agg(F.min("ts")).first()
        matches = []
        if min_start_ts:
            matches.append(
                _join_tickets_to_readings(
                    new_tickets, readings.read_between(min_start_ts, max_end_ts)
                )
            )
        if min_reading_ts and batch_id > 0:
            previous_tickets = tickets.read_between(min_reading_ts).filter(
                F.col("batch_id") < batch_id
            )
            matches.append(_join_tickets_to_readings(previous_tickets, new_readings))
        if matches:
            evidence.append_new(batch_id, union_all(matches))

    job.run(["incidents", "telemetry"], process_batch)
    return evidence.read()


def _to_outage_rows(intervals: DataFrame) -> DataFrame:
    return intervals_to_outages(intervals).withColumn(
        "end_week", F.trunc("end_ts", "week")
    )


def _merge_outages(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge stored and new outage intervals for each asset.

    Each input has at most one outage per asset and hour, which bounds the sort size per task.
    """
    intervals = stored.unionByName(changes).withColumnsRenamed(
        {"start_ts": "start", "end_ts": "end"}
    )
    return _to_outage_rows(merge_intervals(intervals, ["asset_id"]))


def _select_mergeable_outages(stored: DataFrame, changes: DataFrame) -> DataFrame:
    (first_week,) = changes.agg(F.trunc(F.min("start_ts"), "week")).first()
    return stored.filter(F.col("end_week") >= first_week)


def _join_tickets_to_readings(tickets: DataFrame, readings: DataFrame) -> DataFrame:
    """Range join tickets to readings, keyed on asset and minute to avoid skew from busy gateways.

    Tickets are clipped to the time range of the readings, so a mistyped year cannot cause a row
    explosion. A ticket's versions are merged within each hour, so a reading matches the ticket
    only once regardless of how many versions it has.
    """
    min_ts, max_ts = readings.agg(F.min("ts"), F.max("ts")).first()
    if min_ts is None:
        return readings.withColumn("incident_id", F.lit(None).cast("string"))
    min_ts = timestamp_literal(min_ts)
    max_ts = timestamp_literal(max_ts)
    step = F.lit(HOUR)
    hours = F.sequence(
        hour_start(F.greatest("start_ts", min_ts)), F.least("end_ts", max_ts), step
    )
    group_keys = ["incident_id", "asset_id", "hour"]
    hourly_intervals = (
        tickets.filter((F.col("start_ts") <= max_ts) & (F.col("end_ts") > min_ts))
        .withColumn("hour", F.explode(hours))
        .groupBy(*group_keys, F.greatest("start_ts", "hour").alias("start"))
        .agg(F.max("end_ts").alias("end"))
    )
    binned_readings = readings.withColumn("minute", time_bucket("ts", MINUTE))
    reading_minutes = binned_readings.groupBy(
        "asset_id", hour_start("ts").alias("hour")
    ).agg(F.collect_set("minute").alias("minutes"))
    binned_tickets = (
        lookup(
            merge_intervals(hourly_intervals, group_keys),
            reading_minutes,
            ["asset_id", "hour"],
        )
        .select(
            "incident_id",
            "asset_id",
            "start",
            "end",
            F.explode("minutes").alias("minute"),
        )
        .filter(
            F.col("minute").between(
                time_bucket("start", MINUTE), time_bucket("end", MINUTE)
            )
        )
    )
    return (
        binned_readings.join(binned_tickets, ["asset_id", "minute"])
        .filter("start <= ts AND ts < end")
        .select("incident_id", "asset_id", "ts")
    )
