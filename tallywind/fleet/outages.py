"""Outage detection from telemetry. ``telemetry`` is always the staged table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.functions.predicates import is_down, is_up
from tallywind.functions.times import (
    HOUR,
    SECONDS_PER_HOUR,
    seconds_to_hours,
    seconds_between,
)
from tallywind.operators.intervals import sessionize
from tallywind.operators.numbering import add_row_numbers

# Inclusive upper bounds on outage duration, in whole hours, for low and medium severity.
LOW_SEVERITY_HOURS = 2
MEDIUM_SEVERITY_HOURS = 6
INCIDENT_ID_FORMAT = "I%08d"


def find_downtime_intervals(telemetry: DataFrame, step: timedelta = HOUR) -> DataFrame:
    """Sessionize each asset's ``down`` readings into intervals from ``start`` to ``end``.

    Readings at most ``step`` apart share an interval, which ends one step after its last reading.
    Readings with any other status are ignored and do not end an interval.
    """
    return sessionize(telemetry.filter(is_down()), ["asset_id"], "ts", step)


def intervals_to_outages(intervals: DataFrame) -> DataFrame:
    """Convert intervals to outage records with start, end and duration in whole hours."""
    duration_seconds = (F.col("end") - F.col("start")).cast("long")
    return intervals.select(
        "asset_id",
        F.col("start").alias("start_ts"),
        F.col("end").alias("end_ts"),
        (duration_seconds / SECONDS_PER_HOUR).cast("int").alias("duration_hours"),
    )


def detect_outages(
    telemetry: DataFrame, step: timedelta = HOUR, min_hours: int = 1
) -> DataFrame:
    """Return one row per outage lasting at least ``min_hours``."""
    return intervals_to_outages(find_downtime_intervals(telemetry, step)).filter(
        F.col("duration_hours") >= min_hours
    )


def classify_incidents(outages: DataFrame, cause: Column | None = None) -> DataFrame:
    """Assign each outage a severity by duration and a sequential id ordered by asset and start.

    Telemetry does not record why an asset went down, so ``cause`` is null unless provided.
    """
    hours = F.col("duration_hours")
    severity = (
        F.when(hours <= LOW_SEVERITY_HOURS, "low")
        .when(hours <= MEDIUM_SEVERITY_HOURS, "medium")
        .otherwise("high")
    )
    return add_row_numbers(outages, ["asset_id", "start_ts"], "position").select(
        F.format_string(INCIDENT_ID_FORMAT, "position").alias("incident_id"),
        "asset_id",
        "start_ts",
        "end_ts",
        "duration_hours",
        severity.alias("severity"),
        (F.lit(None) if cause is None else cause).cast("string").alias("cause"),
    )


def asset_reliability_scorecard(assets: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compute uptime, outage statistics, MTTR and MTBF for every registered asset.

    Mean time between failures (MTBF) is the span from the first outage's start to the last one's
    end, minus total downtime, divided by the number of gaps between outages.
    """
    uptime_stats = telemetry.groupBy("asset_id").agg(
        F.count("*").alias("readings"),
        (F.count_if(is_up()) / F.count("*")).alias("uptime_pct"),
    )
    outage_count = F.count("*")
    duration_seconds = seconds_between("start", "end")
    total_gap_seconds = seconds_between(F.min("start"), F.max("end")) - F.sum(
        duration_seconds
    )
    outage_stats = (
        find_downtime_intervals(telemetry)
        .groupBy("asset_id")
        .agg(
            outage_count.alias("outage_count"),
            (seconds_to_hours(F.sum(duration_seconds)) / outage_count).alias(
                "mttr_hours"
            ),
            seconds_to_hours(F.max(duration_seconds)).alias("longest_outage_hours"),
            F.try_divide(seconds_to_hours(total_gap_seconds), outage_count - 1).alias(
                "mtbf_hours"
            ),
        )
    )
    return (
        assets.select("asset_id")
        .join(uptime_stats, "asset_id", "left")
        .join(outage_stats, "asset_id", "left")
        .fillna(0, ["readings", "outage_count"])
    )
