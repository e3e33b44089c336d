"""Fleet telemetry completeness and capacity availability metrics."""

import math
from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.functions.predicates import has_plausible_wind, is_up
from tallywind.functions.times import HOUR, timestamp_literal
from tallywind.operators.joins import union_all
from tallywind.operators.sweeps import accumulate
from tallywind.sources.scratch import materialize

HOURS_PER_DAY = 24

# Cut-in, rated and cut-out wind speeds of a typical offshore turbine, in m/s.
CUT_IN_MS, RATED_MS, CUT_OUT_MS = 3.0, 12.0, 25.0


def capacity_availability(daily_uptime: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute the capacity-weighted uptime of reporting turbines per day and region."""
    return (
        daily_uptime.join(_filter_turbines(assets), "asset_id")
        .groupBy("date_day", "region")
        .agg(
            F.sum("capacity_kw").alias("reporting_kw"),
            F.expr("sum(capacity_kw * (downtime_hours / total_hours))").alias(
                "unavailable_kw"
            ),
            F.expr("sum(capacity_kw * uptime_pct) / sum(capacity_kw)").alias(
                "availability"
            ),
        )
    )


def lost_generation_daily(telemetry: DataFrame, assets: DataFrame) -> DataFrame:
    """Estimate potential generation and energy lost to downtime per day and region.

    Downtime loses far more energy in high wind than in low wind, which uptime does not capture.
    A turbine's plausible wind readings are extrapolated to all hours in which it reported that
    day. Turbines with no plausible readings do not contribute.
    """
    wind = F.col("wind_speed_ms")
    power_curve = (F.least(wind, F.lit(RATED_MS)) ** 3 - CUT_IN_MS**3) / (
        RATED_MS**3 - CUT_IN_MS**3
    )
    load_factor = F.when(wind.between(CUT_IN_MS, CUT_OUT_MS), power_curve).when(
        has_plausible_wind(), 0.0
    )
    asset_days = telemetry.groupBy("asset_id", F.to_date("ts").alias("date_day")).agg(
        (F.avg(load_factor) * _count_reported_hours()).alias("full_load_hours"),
        (F.avg(load_factor * (~is_up()).cast("int")) * _count_reported_hours()).alias(
            "lost_hours"
        ),
    )
    return (
        asset_days.join(_filter_turbines(assets), "asset_id")
        .groupBy("date_day", "region")
        .agg(
            F.expr("sum(capacity_kw * full_load_hours)").alias("potential_kwh"),
            F.expr("sum(capacity_kw * lost_hours)").alias("lost_kwh"),
        )
        .withColumn(
            "energy_availability", 1 - F.try_divide("lost_kwh", "potential_kwh")
        )
    )


def asset_hour_grid(
    assets: DataFrame, telemetry: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count readings for every registered asset and whole hour from ``start`` through ``end``.

    Readings are pre-aggregated to one row per asset and day and only exploded into hours after
    the join, so the join shuffles 24 times fewer rows than the full grid.
    """
    first_day = F.lit(start.date())
    last_day = F.lit(end.date())
    hourly_counts_sql = ", ".join(
        f"count_if(hour = {hour})" for hour in range(HOURS_PER_DAY)
    )
    counts = (
        telemetry.select(
            "asset_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")
        )
        .filter(F.col("day").between(first_day, last_day))
        .groupBy("asset_id", "day")
        .agg(F.expr(f"array({hourly_counts_sql})").alias("counts"))
    )
    date_spine = assets.select(
        "asset_id", F.explode(F.sequence(first_day, last_day)).alias("day")
    )
    zero_counts = F.array_repeat(F.lit(0).cast("long"), HOURS_PER_DAY)
    asset_hours = date_spine.join(counts, ["asset_id", "day"], "left").select(
        "asset_id",
        F.datediff("day", first_day).alias("days"),
        F.posexplode(F.coalesce("counts", zero_counts)).alias("hour", "readings"),
    )
    origin = datetime.combine(start.date(), time.min)
    hour_offset = F.col("days") * HOURS_PER_DAY + F.col("hour")
    in_range = hour_offset.between(
        math.ceil((start - origin) / HOUR), (end - origin) // HOUR
    )
    ts = timestamp_literal(origin) + hour_offset.cast("interval hour")
    return asset_hours.filter(in_range).select("asset_id", ts.alias("ts"), "readings")


def telemetry_completeness(assets: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compute the fraction of expected hourly readings received per day and region.

    The date range spans the first to the last reading of any asset, registered or not. An asset
    is expected to report from its installation date, or on every day if that date is null.
    """
    asset_days = telemetry.groupBy("asset_id", F.to_date("ts").alias("at")).agg(
        _count_reported_hours().alias("hours")
    )
    registered_assets = assets.withColumn("registered", F.lit(True))
    is_expected = F.expr("registered AND (installed_at IS NULL OR installed_at <= at)")
    reported = materialize(
        asset_days.join(registered_assets, "asset_id", "left")
        .groupBy("region", "at")
        .agg(
            F.count_if(is_expected).alias("reporting"),
            F.sum(F.when(is_expected, F.col("hours"))).alias("hours"),
        )
    )
    first_day = reported.agg(F.min("at")).scalar()
    end_day_exclusive = reported.agg(F.date_add(F.max("at"), 1)).scalar()
    installations = (
        assets.select("region", F.greatest("installed_at", first_day).alias("at"))
        .filter(first_day.isNotNull())
        .groupBy("region", "at")
        .agg(F.count("*").alias("expected"))
    )
    expected = accumulate(installations, ["region"], ["expected"], end_day_exclusive)
    measures = ["expected", "reporting", "hours"]
    return (
        union_all([expected, reported])
        .groupBy("at", "region")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
        .filter("expected > 0")
        .selectExpr(
            "at AS date_day",
            "region",
            "expected AS expected_assets",
            "expected - reporting AS silent_assets",
            "hours AS reported_hours",
            f"hours / ({HOURS_PER_DAY} * expected) AS completeness",
        )
    )


def _filter_turbines(assets: DataFrame) -> DataFrame:
    return assets.filter("asset_type = 'turbine' AND capacity_kw > 0")


def _count_reported_hours() -> Column:
    """Count distinct hours in a day's readings, using a bitmask to avoid an extra shuffle."""
    return F.expr("bit_count(bit_or(shiftleft(1, hour(ts))))")
