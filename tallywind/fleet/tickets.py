"""Staff-reported outage tickets. ``incidents`` holds the current version of each ticket."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.functions.times import (
    seconds_to_hours,
    dates_in_interval,
    hour_start,
    day_start,
    seconds_between,
    timestamp_literal,
)
from tallywind.operators.intervals import max_preceding_end
from tallywind.operators.joins import lookup, union_all
from tallywind.operators.quantiles import quantile_candidate
from tallywind.operators.sweeps import net_changes, running_total
from tallywind.operators.versions import greatest_per_key
from tallywind.sources.scratch import materialize

# The most recently loaded version is current. The remaining columns are tie-breakers.
VERSION_ORDER = (
    "loaded_at",
    "end_ts",
    "start_ts",
    "asset_id",
    "duration_hours",
    "severity",
    "cause",
)


def current_incidents(versions: DataFrame) -> DataFrame:
    """Deduplicate staged ticket versions, keeping the latest per ticket by ``loaded_at``."""
    return greatest_per_key(versions, ["incident_id"], VERSION_ORDER)


def split_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split intervals into one row per ``date_day``, with ``start`` and ``end`` clipped to the day.

    Intervals are half-open, ``[start_ts, end_ts)``. Empty and inverted intervals are dropped.
    """
    interval_days = intervals.filter("end_ts > start_ts").withColumn(
        "date_day", F.explode(dates_in_interval("start_ts", "end_ts"))
    )
    return interval_days.withColumns(
        {
            "start": F.greatest("start_ts", day_start("date_day")),
            "end": F.least("end_ts", day_start(F.date_add("date_day", 1))),
        }
    )


def incident_downtime_daily(incidents: DataFrame) -> DataFrame:
    """Compute the ticket count and hours covered by at least one ticket per asset and day.

    Tickets are ordered by start, and each adds only the time not covered by earlier ones. The
    window is partitioned by asset and day, and tickets with the same start are pre-aggregated.
    """
    keys = ["asset_id", "date_day"]
    tickets_by_start = (
        split_at_midnight(incidents)
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), F.count("*").alias("tickets"))
    )
    prev_max_end = max_preceding_end(keys)
    added_seconds = seconds_between(
        F.greatest("start", prev_max_end), F.greatest("end", prev_max_end)
    )
    return (
        tickets_by_start.withColumn("added", added_seconds)
        .groupBy(*keys)
        .agg(
            seconds_to_hours(F.sum("added")).alias("downtime_hours"),
            F.sum("tickets").alias("incident_count"),
        )
    )


def peak_open_incidents(incidents: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute peak concurrent open tickets per region and day, and when the peak first occurred.

    Tickets are split at midnight, so each day's count starts at zero. One running total is computed
    within each hour, and a second over the day's hours adds the tickets open at the start of that
    hour. This limits each event-level sort to one hour of one region.
    """
    with_region = lookup(incidents, assets.select("asset_id", "region"), ["asset_id"])
    keys = ["region", "date_day"]
    deltas = net_changes(
        split_at_midnight(with_region).withColumn("open", F.lit(1)), keys, ["open"]
    )
    # Negate the counts so that min(struct) picks the highest count at its earliest timestamp.
    hourly_peaks = (
        deltas.withColumn("hour", hour_start("at"))
        .withColumn("fall", -running_total("open", [*keys, "hour"]))
        .groupBy(*keys, "hour")
        .agg(F.sum("open").alias("net"), F.min(F.struct("fall", "at")).alias("peak"))
        .withColumnRenamed("hour", "at")
    )
    open_at_hour_start = running_total("net", keys) - F.col("net")
    peak = F.struct((F.col("peak.fall") - open_at_hour_start).alias("fall"), "peak.at")
    return (
        hourly_peaks.withColumn("peak", peak)
        .groupBy(*keys)
        .agg(F.min("peak").alias("peak"))
        .selectExpr(*keys, "-peak.fall AS peak_open", "peak.at AS peak_ts")
    )


def incident_cause_totals(incidents: DataFrame, assets: DataFrame) -> DataFrame:
    """Roll up ticket counts and repair times by region and cause, by region, and overall.

    Repair times exclude null and negative durations. Tickets are pre-aggregated into counts per
    duration, from which the subtotals and the exact 90th percentile are computed.
    """
    valid_hours = F.when(
        F.col("duration_hours") >= 0, F.col("duration_hours").cast("long")
    )
    duration_counts = (
        lookup(incidents, assets.select("asset_id", "region"), ["asset_id"], "left")
        .groupBy("region", "cause", valid_hours.alias("hours"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("severity") == "high").alias("high"),
        )
    )
    level = F.expr(
        "array('cause', 'region', 'all')[grouping(region) + grouping(cause)]"
    )
    grouping_sets = [["region", "cause", "hours"], ["region", "hours"], ["hours"]]
    subtotals = duration_counts.groupingSets(
        grouping_sets, "region", "cause", "hours"
    ).agg(
        level.alias("level"), F.sum("count").alias("count"), F.sum("high").alias("high")
    )
    # Ensure a grand total row exists even if there are no tickets.
    zero_total = incidents.sparkSession.sql(
        "SELECT 'all' AS level, 0L AS count, 0L AS high"
    )
    keys = ["level", "region", "cause"]
    mean_hours = F.expr(
        "sum(hours * count) / sum(count) FILTER (WHERE hours IS NOT NULL)"
    )
    return (
        union_all([subtotals, zero_total])
        .withColumn("p90", quantile_candidate(keys, "hours", 90))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("incident_count"),
            F.sum("high").alias("high_count"),
            mean_hours.alias("mttr_hours"),
            F.min("p90").alias("p90_hours"),
        )
    )


def reconcile_outages(outages: DataFrame, incidents: DataFrame) -> DataFrame:
    """Match outages to overlapping tickets, and include unmatched rows from both sides.

    The join keys are asset and day. An asset's outages last at least an hour and never overlap,
    so a ticket joins to at most 25 of them per day. Pairs spanning several days are deduplicated
    by keeping the day on which the overlap starts. Before the join, tickets are clipped to the
    outages' overall time range, which preserves all matches and limits row explosion from
    mistyped years.
    """
    outages = materialize(outages.select("asset_id", "start_ts", "end_ts"))
    tickets = incidents.filter("end_ts > start_ts")
    outage_days = split_at_midnight(outages).selectExpr(
        "asset_id", "date_day", "start_ts AS outage_start", "end_ts AS outage_end"
    )
    overlap_start = F.greatest("outage_start", "start_ts")
    overlap_end = F.least("outage_end", "end_ts")
    min_ts, max_ts = outages.agg(F.min("start_ts"), F.max("end_ts")).first()
    min_ts = timestamp_literal(min_ts or datetime.max)
    max_ts = timestamp_literal(max_ts or datetime.min)
    clipped_tickets = tickets.withColumns(
        {
            "start_ts": F.greatest("start_ts", min_ts),
            "end_ts": F.least("end_ts", max_ts),
        }
    )
    matched = materialize(
        lookup(
            split_at_midnight(clipped_tickets), outage_days, ["asset_id", "date_day"]
        )
        .filter(
            (overlap_start < overlap_end)
            & (F.to_date(overlap_start) == F.col("date_day"))
        )
        .select(
            "asset_id",
            "outage_start",
            "outage_end",
            "incident_id",
            F.lit("matched").alias("finding"),
            seconds_to_hours(seconds_between(overlap_start, overlap_end)).alias(
                "overlap_hours"
            ),
        )
    )
    outage_key = ["asset_id", "outage_start"]
    unreported = outages.selectExpr(
        "asset_id",
        "start_ts AS outage_start",
        "end_ts AS outage_end",
        "'unreported' AS finding",
    ).join(matched.select(*outage_key).distinct(), outage_key, "left_anti")
    unconfirmed = tickets.selectExpr(
        "asset_id", "incident_id", "'unconfirmed' AS finding"
    ).join(matched, "incident_id", "left_anti")
    return union_all([matched, unreported, unconfirmed]).fillna({"overlap_hours": 0.0})
