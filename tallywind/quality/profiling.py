"""Profile the raw feeds: column completeness, cardinality and arrival delay."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.functions.times import DAY, SECONDS_PER_HOUR, seconds_between
from tallywind.operators.joins import union_all
from tallywind.operators.quantiles import bucketed_quantile
from tallywind.sources.scratch import materialize
from tallywind.sources.tables import create_small_df


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and the maximum string length of every column.

    Columns of the same type are unpivoted and counted in one aggregation. This keeps rows one
    value wide, whereas multiple distinct aggregates would copy every full row once per column.
    """
    column_index, dfs_by_type = [], defaultdict(list)
    for table, df in tables.items():
        for column, dtype in df.dtypes:
            dfs_by_type[dtype].append(
                df.selectExpr(f"{len(column_index)} AS id", f"`{column}` AS value")
            )
            column_index.append((len(column_index), table, column))
    profiles = union_all(
        _profile(union_all(dfs), dtype) for dtype, dfs in dfs_by_type.items()
    )
    columns_df = create_small_df(
        profiles.sparkSession,
        column_index,
        "id int, table_name string, column_name string",
    )
    column_stats = columns_df.join(profiles, "id", "left").drop("id")
    return column_stats.fillna(0, ["row_count", "null_count", "distinct_count"])


def _profile(values_df: DataFrame, dtype: str) -> DataFrame:
    length = F.length("value") if dtype == "string" else F.lit(None).cast("int")
    return (
        values_df.groupBy("id", "value")
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.max(length).alias("max_length"),
        )
    )


def arrival_delays(df: DataFrame, time_column: str) -> DataFrame:
    """Return ``load_day`` and ``delay`` (seconds, rounded down) for rows with an event time."""
    return df.filter(F.isnotnull(time_column)).select(
        F.to_date("loaded_at").alias("load_day"),
        F.floor(seconds_between(time_column, "loaded_at")).cast("long").alias("delay"),
    )


def summarise_delays(delays: DataFrame, keys: list[str]) -> DataFrame:
    """Return late and early row counts and the maximum and p99 delay per key.

    Late rows arrive over a day after their event time, and early rows before it. The exact p99
    uses counts per second of delay. A backfill yields millions of those, so they are bucketed by hour.
    """
    delay, count = F.col("delay"), F.col("count")
    histogram = materialize(delays.groupBy(*keys, "delay").count())
    totals = histogram.groupBy(*keys).agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(delay > DAY.total_seconds(), count).otherwise(0)).alias(
            "late_rows"
        ),
        F.sum(F.when(delay < 0, count).otherwise(0)).alias("early_rows"),
        F.max(delay).alias("max_delay_seconds"),
    )
    p99_df = bucketed_quantile(
        histogram, keys, "delay", 99, band_width=SECONDS_PER_HOUR
    )
    return totals.join(p99_df.withColumnRenamed("quantile", "p99_delay_seconds"), keys)
