"""Reduce pairwise comparisons within large groups and distribute them across tasks.

Two rows must be compared if they share a ``key`` and at least one has ``is_indexed`` set. A
*hot key* has more indexed rows than a few tasks should process. It is split into finer keys based
on where its rows differ, and the resulting groups are partitioned into *tiles* of bounded size.
"""

from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.llm.corpus import settle
from tallywind.llm.workers import map_groups
from tallywind.operators.joins import lookup, union_all

WITHIN, LEFT, RIGHT = range(3)
HOT_KEY_PARTS = 4
SAMPLE_ROWS = 1024


def count_large_groups(df: DataFrame, over: int = 1) -> DataFrame:
    """Count ``indexed`` rows and ``others`` for keys with an indexed row and more than ``over`` rows."""
    return settle(
        df.groupBy("key")
        .agg(
            F.count_if("is_indexed").alias("indexed"),
            F.count_if(~F.col("is_indexed")).alias("others"),
        )
        .filter((F.col("indexed") > 0) & (F.col("indexed") + F.col("others") > over))
    )


def count_equal_pairs(values: Iterable[Hashable]) -> int:
    """Count the unordered pairs of equal values."""
    return sum(count * (count - 1) // 2 for count in Counter(values).values())


def split_hot_keys(
    df: DataFrame,
    group_sizes: DataFrame,
    value: str,
    make_plan: Callable[[list], list[int]],
    apply_plan: Callable[[DataFrame], DataFrame],
    tile_rows: int,
) -> tuple[DataFrame, list[DataFrame]]:
    """Split hot keys iteratively. Return the rows of regular keys and of any remaining hot keys.

    ``df`` and the results include the ``group_sizes`` counts. ``make_plan`` receives the ``value``
    column of about ``SAMPLE_ROWS`` indexed rows of a hot key, and returns an empty plan unless it
    can separate most of them. ``apply_plan`` assigns finer keys to rows with a ``plan``. Every plan
    must leave similar rows sharing at least one key, so sampling only affects performance.
    """
    is_hot = F.col("indexed") > HOT_KEY_PARTS * tile_rows
    is_sampled = F.pmod(F.xxhash64("key", value), F.col("indexed")) < SAMPLE_ROWS
    plan_fn = partial(_plan_hot_key_split, value=value, make_plan=make_plan)
    regular_dfs, hot_dfs = [], []
    while not group_sizes.filter(is_hot).isEmpty():
        df = settle(df)
        sample = df.filter(is_hot & F.col("is_indexed") & is_sampled).select(
            "key", value
        )
        plans = settle(
            map_groups(sample, ["key"], plan_fn, "key long, plan array<long>")
        )
        regular_dfs.append(df.filter(~is_hot))
        hot_dfs.append(
            lookup(df.filter(is_hot), plans.select("key"), ["key"], "left_anti")
        )
        with_plans = lookup(df.filter(is_hot).drop("indexed", "others"), plans, ["key"])
        rekeyed = apply_plan(with_plans).select(*with_plans.drop("plan").columns)
        group_sizes = count_large_groups(rekeyed)
        df = lookup(rekeyed, group_sizes, ["key"])
    return union_all([*regular_dfs, df]), [
        hot_df for hot_df in hot_dfs if not hot_df.isEmpty()
    ]


def assign_tiles(df: DataFrame, id_col: Column, tile_rows: int) -> DataFrame:
    """Add ``tile`` and ``side`` so that each pair of rows to compare shares exactly one tile.

    Large groups are hash-partitioned on ``id_col`` into parts of about ``tile_rows`` rows, with
    indexed and unindexed rows in separate parts. Each indexed part forms one tile for comparisons
    ``WITHIN`` it, plus one with every other part to compare ``LEFT`` rows against ``RIGHT`` rows.
    Tile ids are hashes; a collision only causes extra comparisons.
    """
    n_indexed = F.col("indexed")
    n_unindexed = F.col("others")
    id_hash = F.xxhash64(id_col)
    indexed_parts = F.ceil(n_indexed / tile_rows)
    unindexed_parts = F.when(
        n_indexed + n_unindexed > tile_rows, F.ceil(n_unindexed / tile_rows)
    ).otherwise(0)
    in_indexed_part = F.col("is_indexed") | (unindexed_parts == 0)
    part = F.when(in_indexed_part, F.pmod(id_hash, indexed_parts)).otherwise(
        indexed_parts + F.pmod(id_hash, unindexed_parts)
    )
    replication_factor = F.when(
        in_indexed_part, indexed_parts + unindexed_parts
    ).otherwise(indexed_parts)

    own_part = F.col("own_part")
    other_part = F.col("other_part")
    side = (
        F.when(own_part == other_part, WITHIN)
        .when(own_part < other_part, LEFT)
        .otherwise(RIGHT)
    )
    tile_hash = F.xxhash64(
        "key", F.least(own_part, other_part), F.greatest(own_part, other_part)
    )
    tile = F.shiftleft(tile_hash, 1) + (own_part != other_part).cast("long")
    return (
        df.withColumn("own_part", part)
        .withColumn(
            "other_part", F.explode(F.sequence(F.lit(0), replication_factor - 1))
        )
        .withColumns({"tile": tile, "side": side})
        .drop("own_part", "other_part", "key", "indexed", "others")
    )


def _plan_hot_key_split(
    sample: pa.Table, value: str, make_plan: Callable[[list], list[int]]
) -> pa.Table:
    plan = make_plan(sample[value].to_pylist())
    plans = pa.array([plan] if plan else [], pa.list_(pa.int64()))
    return pa.table({"key": sample["key"][: len(plans)], "plan": plans})
