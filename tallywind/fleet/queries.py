"""Fleet reports and jobs that read feeds from a source directory."""

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.defaults import MONITORING_END, MONITORING_START
from tallywind.fleet import availability, outages, tickets, wind
from tallywind.sources.feeds import read_feed
from tallywind.sources.scratch import scratch_folder
from tallywind.sources.tables import write_table
from tallywind.warehouse.catalog import open_verified_models
from tallywind.warehouse.queries import dim_asset, fct_asset_uptime_daily, stg_telemetry
from tallywind.warehouse.staging import stg_incidents


def detect_outages(
    spark: SparkSession, source_dir: str, min_hours: int = 1
) -> DataFrame:
    """Detect outages lasting at least ``min_hours`` from telemetry."""
    return outages.detect_outages(stg_telemetry(spark, source_dir), min_hours=min_hours)


def derive_incidents(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_hours: int = 1,
    cause: str | None = None,
) -> DataFrame:
    """Derive incidents with ids and severities from telemetry and write ``derived_incidents``."""
    telemetry = open_verified_models(spark, source_dir)["stg_telemetry"]
    detected_outages = outages.detect_outages(telemetry, min_hours=min_hours)
    path = posixpath.join(output_dir or scratch_folder(spark), "derived_incidents")
    return write_table(outages.classify_incidents(detected_outages, F.lit(cause)), path)


def asset_reliability_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report uptime, outages, mean time to recovery and mean time between failures per asset."""
    assets = dim_asset(spark, source_dir)
    return outages.asset_reliability_scorecard(assets, stg_telemetry(spark, source_dir))


def current_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest closed version of each ticket."""
    versions = stg_incidents(
        read_feed(spark, source_dir, "incidents"), keep=["loaded_at"]
    )
    return tickets.current_incidents(versions)


def reconcile_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match outages to tickets, and flag unreported outages and unconfirmed tickets."""
    detected_outages = detect_outages(spark, source_dir)
    return tickets.reconcile_outages(
        detected_outages, current_incidents(spark, source_dir)
    )


def incident_downtime_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute ticketed downtime per asset and day, counting overlapping time once."""
    return tickets.incident_downtime_daily(current_incidents(spark, source_dir))


def peak_open_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute peak concurrent open tickets per region and day, for crew planning."""
    incidents = current_incidents(spark, source_dir)
    return tickets.peak_open_incidents(incidents, dim_asset(spark, source_dir))


def incident_cause_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate ticket counts and repair times by region and cause, with subtotals."""
    incidents = current_incidents(spark, source_dir)
    return tickets.incident_cause_totals(incidents, dim_asset(spark, source_dir))


def capacity_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute capacity-weighted turbine availability per day and region."""
    daily_uptime = fct_asset_uptime_daily(spark, source_dir)
    return availability.capacity_availability(
        daily_uptime, dim_asset(spark, source_dir)
    )


def lost_generation_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate energy lost to turbine downtime per day and region from observed wind speeds."""
    telemetry = stg_telemetry(spark, source_dir)
    return availability.lost_generation_daily(telemetry, dim_asset(spark, source_dir))


def asset_hour_grid(
    spark: SparkSession,
    source_dir: str,
    start: datetime = MONITORING_START,
    end: datetime = MONITORING_END,
) -> DataFrame:
    """Return every expected asset-hour with the number of readings received."""
    assets = dim_asset(spark, source_dir)
    return availability.asset_hour_grid(
        assets, stg_telemetry(spark, source_dir), start, end
    )


def telemetry_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the fraction of expected hourly readings received per day and region."""
    assets = dim_asset(spark, source_dir)
    return availability.telemetry_completeness(assets, stg_telemetry(spark, source_dir))


def expected_wind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each reading with the expected wind speed for its region and hour of day."""
    return wind.with_expected_wind(
        stg_telemetry(spark, source_dir), dim_asset(spark, source_dir)
    )


def wind_anomalies(
    spark: SparkSession, source_dir: str, tolerance: float = wind.ANOMALY_THRESHOLD_MS
) -> DataFrame:
    """Detect wind readings far from their region's hourly median, a sign of faulty sensors."""
    telemetry = stg_telemetry(spark, source_dir)
    return wind.detect_wind_anomalies(
        telemetry, dim_asset(spark, source_dir), tolerance
    )


def fill_missing_wind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return wind speed per asset and timestamp, interpolating missing and implausible values."""
    return wind.fill_missing_wind(stg_telemetry(spark, source_dir))


def approx_wind_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile wind speeds per region and week."""
    telemetry = stg_telemetry(spark, source_dir)
    return wind.approx_wind_quantiles(telemetry, dim_asset(spark, source_dir))


def fit_wind_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit each region's baseline wind speed and diurnal amplitude to its telemetry."""
    return wind.fit_wind_baselines(
        stg_telemetry(spark, source_dir), dim_asset(spark, source_dir)
    )
