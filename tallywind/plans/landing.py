"""Ingest the raw feeds, unchanged, into bronze tables that give the build a reliable input."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.operators.joins import union_all
from tallywind.session import run_together
from tallywind.sources.feeds import WAREHOUSE_FEEDS, id_column, read_verified
from tallywind.sources.scratch import scratch_folder
from tallywind.sources.tables import DAY, with_day, write_table

PARTITIONED_FEEDS = ("events", "telemetry")


def land_feeds(
    spark: SparkSession, source_dir: str, bronze_dir: str, arrival: bool = True
) -> dict[str, DataFrame]:
    """Overwrite the six bronze tables. If any file is missing a column, no table is modified.

    Events and telemetry are partitioned by ``date_day``, derived from their event time.
    """
    verified_dfs = run_together(
        spark,
        lambda feed: read_verified(spark, source_dir, feed, arrival),
        WAREHOUSE_FEEDS,
    )
    feeds = dict(zip(WAREHOUSE_FEEDS, verified_dfs, strict=True))

    def land_feed(feed: str) -> DataFrame:
        path = posixpath.join(bronze_dir, feed)
        if feed in PARTITIONED_FEEDS:
            return write_table(
                with_day(feeds[feed], WAREHOUSE_FEEDS[feed]), path, [DAY]
            ).drop(DAY)
        return write_table(feeds[feed], path)

    return dict(zip(feeds, run_together(spark, land_feed, feeds), strict=True))


def land_bronze(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str | None = None,
    arrival: bool = True,
) -> DataFrame:
    """Land the six feeds and return each written table's row count, ID count and time range.

    If ``arrival`` is false, ``loaded_at`` is neither required nor kept, allowing plain extracts.
    """
    bronze_tables = land_feeds(
        spark, source_dir, bronze_dir or scratch_folder(spark), arrival
    )
    return union_all(
        df.agg(
            F.lit(feed).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(id_column(feed)).alias("distinct_ids"),
            F.min(WAREHOUSE_FEEDS[feed]).alias("first_ts"),
            F.max(WAREHOUSE_FEEDS[feed]).alias("last_ts"),
        )
        for feed, df in bronze_tables.items()
    )
