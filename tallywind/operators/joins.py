"""Skew-tolerant joins against lookup tables with one row per join key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.sources.tables import estimated_bytes

# Keys with at least this share of the rows are salted across all tasks. At most 200 keys qualify.
HOT_KEY_SHARE = 0.005

SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
MAX_PARTITIONS = 2**24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed, to a lookup table with one row per join key.

    The lookup table is broadcast only if it fits within the session's broadcast threshold.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return shuffled_lookup(df, lookup_df, keys, how)


def shuffled_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle-join to a large lookup table, splitting each hot key across multiple tasks.

    AQE's skew join does this from shuffle statistics, so ``df`` is computed only once. If it is
    disabled, hot keys are detected in a separate pass and salted.
    """
    if all(
        df.sparkSession.conf.get(name).lower() == "true" for name in SKEW_JOIN_SETTINGS
    ):
        return _clear_partitioning(
            df.join(_clear_partitioning(lookup_df), list(keys), how)
        )
    return _salted_join(df, lookup_df, keys, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size, going by its files, is within ``autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without changing the partitions.

    AQE won't split a skewed join that shares partitioning with an upstream or downstream operator.
    """
    return df.coalesce(MAX_PARTITIONS)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    (hot_keys,) = (
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()
    )
    is_hot = key_hash.isin(hot_keys)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt by input partition ID: it spreads even identical rows and, unlike a random salt, is
    # deterministic across task retries.
    salted = df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
