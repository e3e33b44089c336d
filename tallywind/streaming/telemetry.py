"""Streaming jobs that maintain fleet metrics and asset status using a static asset dimension."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.functions.predicates import is_down, is_up
from tallywind.functions.times import hour_start
from tallywind.operators.joins import lookup
from tallywind.sources.feeds import read_feed_files
from tallywind.sources.merged import make_sum_combiner
from tallywind.sources.scratch import cached
from tallywind.streaming.runner import CATCH_UP, Pace, StreamJob
from tallywind.warehouse.queries import dim_asset
from tallywind.warehouse.staging import standardise, stg_telemetry

SILENCE_THRESHOLD = timedelta(hours=3)
BOARD_SHARDS = 4

UPTIME_SCHEMA = """
    hour_start timestamp_ntz, region string, asset_type string,
    readings bigint, down_readings bigint, uptime_pct double, month date
"""
QUALITY_SCHEMA = """
    load_hour timestamp_ntz, row_count bigint, null_key_rows bigint, bad_status_rows bigint,
    orphan_rows bigint, failed_rows bigint, month date
"""
BOARD_SCHEMA = """
    asset_id string, last_ts timestamp_ntz, state string, last_fault timestamp_ntz, shard int
"""


def stream_region_uptime(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return ``region_uptime``, the uptime per hour, region and asset type."""
    job = StreamJob(spark, "region_uptime", source_dir, output_dir, pace)
    table = job.merged_table("region_uptime", UPTIME_SCHEMA, "month")
    assets = dim_asset(spark, source_dir)
    group_keys = ["hour_start", "region", "asset_type"]

    def merge_uptime(stored: DataFrame, changes: DataFrame) -> DataFrame:
        counts = make_sum_combiner(["month", *group_keys])(
            stored.drop("uptime_pct"), changes
        )
        return counts.withColumn(
            "uptime_pct", F.expr("(readings - down_readings) / readings")
        )

    def process_batch(batch_id: int, raw_df: DataFrame) -> None:
        readings = stg_telemetry(raw_df).select(
            "asset_id", hour_start("ts").alias("hour_start"), (~is_up()).alias("down")
        )
        changes = (
            lookup(
                readings,
                assets.select("asset_id", "region", "asset_type"),
                ["asset_id"],
            )
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("readings"),
                F.count_if("down").alias("down_readings"),
            )
            .withColumn("month", F.trunc("hour_start", "month"))
        )
        with cached(changes):
            table.merge(str(batch_id), changes, merge_uptime)

    job.run(["telemetry"], process_batch)
    return table.read().drop("month")


def stream_quality_monitor(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return ``telemetry_quality``, the counts of invalid readings per load hour."""
    job = StreamJob(spark, "quality_monitor", source_dir, output_dir, pace)
    table = job.merged_table("telemetry_quality", QUALITY_SCHEMA, "month")
    assets = dim_asset(spark, source_dir).select(
        "asset_id", F.lit(True).alias("registered")
    )

    def process_batch(batch_id: int, raw_df: DataFrame) -> None:
        readings = standardise(raw_df, "telemetry", keep=["loaded_at"]).select(
            "asset_id",
            hour_start("loaded_at").alias("load_hour"),
            F.expr("asset_id IS NULL OR ts IS NULL").alias("null_key"),
            (~is_up() & ~is_down()).alias("bad_status"),
        )
        changes = (
            lookup(readings, assets, ["asset_id"], "left")
            .withColumn("orphan", F.expr("asset_id IS NOT NULL AND registered IS NULL"))
            .groupBy("load_hour")
            .agg(
                F.count("*").alias("row_count"),
                F.count_if("null_key").alias("null_key_rows"),
                F.count_if("bad_status").alias("bad_status_rows"),
                F.count_if("orphan").alias("orphan_rows"),
                F.count_if(F.expr("null_key OR bad_status OR orphan")).alias(
                    "failed_rows"
                ),
            )
            .withColumn("month", F.trunc("load_hour", "month"))
        )
        with cached(changes):
            table.merge(
                str(batch_id), changes, make_sum_combiner(["month", "load_hour"])
            )

    job.run(["telemetry"], process_batch)
    return table.read().drop("month")


def stream_asset_status(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain and return ``asset_status``, the latest state of each registered asset.

    The table is seeded from the asset dimension with every asset as ``never_seen``, and tracks
    each asset's latest reading and fault timestamps. A reading from one asset can make any other
    asset ``silent``, so every batch recomputes the whole table.
    """
    job = StreamJob(spark, "asset_status", source_dir, output_dir, pace)
    table = job.merged_table("asset_status", BOARD_SCHEMA, "shard")
    shard = F.pmod(F.hash("asset_id"), BOARD_SHARDS).alias("shard")
    assets = dim_asset(spark, source_dir).select("asset_id", shard)

    def process_batch(batch_id: int, raw_df: DataFrame) -> None:
        fault_ts = F.when(~is_up(), F.col("ts")).alias("last_fault")
        readings = stg_telemetry(raw_df).select(
            "asset_id", F.col("ts").alias("last_ts"), fault_ts
        )
        table.recover()
        latest_readings = (
            readings.unionByName(table.read().select(*readings.columns))
            .groupBy("asset_id")
            .agg(
                F.max("last_ts").alias("last_ts"),
                F.max("last_fault").alias("last_fault"),
            )
        )
        with cached(assets.join(latest_readings, "asset_id", "left")) as snapshot:
            table.merge(
                str(batch_id), snapshot, lambda _, changes: _with_asset_state(changes)
            )

    process_batch(-1, read_feed_files(spark, [], "telemetry"))
    job.run(["telemetry"], process_batch)
    return table.read().drop("last_fault", "shard")


def _with_asset_state(latest_readings: DataFrame) -> DataFrame:
    last_ts = F.col("last_ts")
    max_ts = latest_readings.agg(F.max(last_ts)).scalar()
    state = (
        F.when(last_ts.isNull(), "never_seen")
        .when(last_ts + F.lit(SILENCE_THRESHOLD) < max_ts, "silent")
        .when(last_ts == F.col("last_fault"), "down")
        .otherwise("up")
    )
    return latest_readings.withColumn("state", state)
