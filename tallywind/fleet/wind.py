"""Wind speed baselines, anomaly detection and interpolation.

``telemetry`` is the staged table and ``assets`` the asset dimension.
"""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.functions.predicates import has_plausible_wind
from tallywind.functions.times import HOUR, MINUTE, seconds_between, time_bucket
from tallywind.operators.dealing import repartition_by_input_size
from tallywind.operators.joins import lookup, union_all
from tallywind.operators.quantiles import quantile_candidate
from tallywind.sources.scratch import materialize

# Mean wind speed per region, the fallback for other regions, and the diurnal amplitude, in m/s.
BASELINES_MS = {"north_sea": 9.5, "irish_sea": 8.5, "channel": 7.5, "atlantic": 10.5}
DEFAULT_BASELINE_MS = 9.0
DIURNAL_AMPLITUDE_MS = 1.5
DEFAULT_REGION = "north_sea"

ANOMALY_THRESHOLD_MS = 3.6
MAX_INTERPOLATION_GAP = timedelta(hours=6)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def diurnal_cycle(hour: Column) -> Column:
    """Return the sinusoidal diurnal factor for an hour of the day, from -1 to 1."""
    return F.sin(hour * (2 * math.pi) / 24)


def with_expected_wind(
    telemetry: DataFrame,
    assets: DataFrame,
    baselines: Mapping[str, float] = BASELINES_MS,
) -> DataFrame:
    """Add the expected wind speed for each reading's region and hour of day, to two decimals."""
    baseline_map = F.map_from_arrays(
        F.lit(list(baselines)), F.lit([float(speed) for speed in baselines.values()])
    )
    baseline = F.coalesce(
        F.try_element_at(baseline_map, "region"), F.lit(DEFAULT_BASELINE_MS)
    )
    asset_baselines = assets.select("asset_id", baseline.alias("baseline"))
    fallback = F.lit(baselines.get(DEFAULT_REGION, DEFAULT_BASELINE_MS))
    expected = F.coalesce("baseline", fallback) + DIURNAL_AMPLITUDE_MS * diurnal_cycle(
        F.hour("ts")
    )
    return lookup(telemetry, asset_baselines, ["asset_id"], "left").select(
        "asset_id",
        "ts",
        "wind_speed_ms",
        (F.rint(F.greatest(expected, F.lit(0.0)) * 100) / 100).alias(
            "expected_wind_ms"
        ),
    )


def regional_wind(telemetry: DataFrame, assets: DataFrame) -> DataFrame:
    """Return plausible wind readings from registered assets, enriched with their region."""
    readings = telemetry.filter(has_plausible_wind())
    with_region = lookup(readings, assets.select("asset_id", "region"), ["asset_id"])
    return with_region.select("asset_id", "ts", "region", "wind_speed_ms")


def detect_wind_anomalies(
    telemetry: DataFrame, assets: DataFrame, tolerance: float = ANOMALY_THRESHOLD_MS
) -> DataFrame:
    """Return readings that deviate from their region's hourly median by more than ``tolerance``.

    The exact lower median is computed from counts per wind speed. Sensors report two decimals,
    so each region and hour has at most 7,501 distinct speeds regardless of the row count.
    """
    keys = ["region", "hour"]
    readings = regional_wind(telemetry, assets.filter("region IS NOT NULL")).withColumn(
        "hour", time_bucket("ts", HOUR)
    )
    medians = materialize(
        readings.groupBy(*keys, "wind_speed_ms")
        .count()
        .withColumn("upper_half", quantile_candidate(keys, "wind_speed_ms", 50))
        .groupBy(*keys)
        .agg(F.min("upper_half").alias("median_wind_ms"))
    )
    deviation = F.abs(F.col("wind_speed_ms") - F.col("median_wind_ms"))
    # Rounding doubles is slow, so only round the few deviations near or above the threshold.
    is_anomaly = (deviation > tolerance - 0.01) & (F.round(deviation, 2) > tolerance)
    anomalies = lookup(readings, medians, keys).filter(is_anomaly)
    return anomalies.select(
        "asset_id", "ts", "region", "wind_speed_ms", "median_wind_ms"
    )


def fill_missing_wind(
    telemetry: DataFrame, max_gap: timedelta = MAX_INTERPOLATION_GAP
) -> DataFrame:
    """Return one wind speed per asset and timestamp: ``measured``, ``interpolated`` or ``missing``.

    A timestamp without a plausible value is linearly interpolated from the asset's previous and
    next measurements, provided both are within ``max_gap`` of it.

    Each asset's history is split into time buckets of width ``max_gap``. Only buckets with a
    missing or implausible value, and the adjacent buckets, go through interpolation.
    """
    valid_wind = F.when(has_plausible_wind(), F.col("wind_speed_ms"))
    readings = telemetry.select(
        "asset_id",
        "ts",
        valid_wind.alias("wind"),
        time_bucket("ts", max_gap).alias("slot"),
    )
    buckets_near_gaps = materialize(
        readings.filter("wind IS NULL")
        .selectExpr(
            "asset_id",
            "explode(array(slot - 1, slot, slot + 1)) AS slot",
            "true AS near",
        )
        .distinct()
    )
    # With fewer partitions than the session setting, Spark would shuffle again for the join.
    min_partitions = int(
        telemetry.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Make slot non-nullable so no branch below gets a null filter and all reuse one scan and shuffle.
    bucketed_readings = readings.withColumn("slot", F.coalesce("slot", F.lit(-2)))
    points = (
        repartition_by_input_size(
            bucketed_readings, ["asset_id", "slot"], min_partitions
        )
        .join(buckets_near_gaps.hint("shuffle_hash"), ["asset_id", "slot"], "left")
        .withColumn("near", F.isnotnull("near"))
        .groupBy("asset_id", "slot", "ts", "near")
        .agg(F.avg("wind").alias("wind"))
    )
    prev_gap = seconds_between("before.ts", "ts").cast("double")
    next_gap = seconds_between("ts", "after.ts").cast("double")
    prev_wind = F.col("before.wind")
    next_wind = F.col("after.wind")
    within_max_gap = (prev_gap <= max_gap.total_seconds()) & (
        next_gap <= max_gap.total_seconds()
    )
    interpolated = prev_wind + (next_wind - prev_wind) * prev_gap / (
        prev_gap + next_gap
    )
    origin = F.when(F.isnotnull("measured"), "measured").when(
        within_max_gap, "interpolated"
    )
    filled = _with_neighbours(points.filter("near")).select(
        "asset_id",
        "ts",
        F.coalesce("measured.wind", F.when(within_max_gap, interpolated)).alias(
            "wind_ms"
        ),
        origin.otherwise("missing").alias("origin"),
    )
    passthrough = points.filter("NOT near").selectExpr(
        "asset_id", "ts", "wind", "'measured'"
    )
    return filled.union(passthrough)


def _with_neighbours(points: DataFrame) -> DataFrame:
    """Add the nearest measurements ``before`` and ``after`` each point with no wind speed.

    A gateway can report every millisecond, so the window is partitioned by asset and minute to
    bound the sort. Minutes with a gap are padded with the nearest measurement on either side,
    taken from a per-minute aggregate.
    """
    points = points.select(
        "asset_id",
        time_bucket("ts", MINUTE).alias("minute"),
        F.when(F.isnotnull("wind"), F.struct("ts", "wind")).alias("measured"),
        "ts",
    )
    asset_window = "IGNORE NULLS OVER (PARTITION BY asset_id ORDER BY minute)"
    boundary_points = (
        points.groupBy("asset_id", "minute")
        .agg(
            F.min("measured").alias("first"),
            F.max("measured").alias("last"),
            F.bool_or(F.isnull("measured")).alias("has_gap"),
        )
        .selectExpr(
            "*", f"array(lag(last) {asset_window}, lead(first) {asset_window}) AS near"
        )
        .filter("has_gap")
        .selectExpr("asset_id", "minute", "explode(array_compact(near)) AS measured")
        .withColumns({"ts": F.col("measured.ts"), "is_borrowed": F.lit(True)})
    )
    minute_window = "IGNORE NULLS OVER (PARTITION BY asset_id, minute ORDER BY ts)"
    neighbours = union_all([points, boundary_points]).selectExpr(
        "*",
        f"lag(measured) {minute_window} AS before",
        f"lead(measured) {minute_window} AS after",
    )
    return neighbours.filter("is_borrowed IS NULL")


def approx_wind_quantiles(telemetry: DataFrame, assets: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 wind speeds per region and week using mergeable sketches."""
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        "wind_speed_ms", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        regional_wind(telemetry, assets)
        .groupBy("region", F.trunc("ts", "week").alias("week_start"))
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def fit_wind_baselines(telemetry: DataFrame, assets: DataFrame) -> DataFrame:
    """Fit each region's baseline wind speed and diurnal amplitude by least squares.

    The fit needs only a few sums, which are pre-aggregated per asset before joining the asset
    dimension. Regions whose readings cover fewer than three distinct hours of the day are
    excluded, as the amplitude may be underdetermined.
    """
    terms = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y", "yy": "y * y"}
    asset_sums = (
        telemetry.filter(has_plausible_wind())
        .select(
            "asset_id", F.hour("ts").alias("hour"), F.col("wind_speed_ms").alias("y")
        )
        .withColumn("x", diurnal_cycle(F.col("hour")))
        .groupBy("asset_id")
        .agg(
            F.count("*").alias("n"),
            F.expr("bit_or(shiftleft(1, hour))").alias("hours"),
            *(F.expr(f"sum({term})").alias(name) for name, term in terms.items()),
        )
    )
    region_means = (
        asset_sums.join(assets, "asset_id")
        .groupBy("region")
        .agg(
            F.sum("n").alias("readings"),
            F.bit_count(F.bit_or("hours")).alias("hours_covered"),
            *(F.expr(f"sum({name}) / sum(n)").alias(name) for name in terms),
        )
    )
    return (
        region_means.filter("hours_covered >= 3")
        .withColumn("slope", F.expr("(xy - x * y) / (xx - x * x)"))
        .selectExpr(
            "region",
            "readings",
            "y - slope * x AS baseline_ms",
            "slope AS amplitude_ms",
            "sqrt(greatest(yy - y * y - slope * (xy - x * y), 0)) AS rmse_ms",
        )
    )
