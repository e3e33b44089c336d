"""Tests for the generic operators against brute-force results on skewed data."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallywind.operators.chains import resolve_roots
from tallywind.operators.intervals import sessionize, merge_periods
from tallywind.operators.joins import lookup
from tallywind.operators.markov import project_population
from tallywind.operators.numbering import add_row_numbers
from tallywind.operators.quantiles import quantile_candidate, bucketed_quantile
from tallywind.operators.sweeps import active_totals
from tallywind.operators.versions import greatest_per_key, least_per_key
from tallywind.sources.tables import create_small_df
from tests.feeds import NAN, TICK, at
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    capture_executed_plans,
    collect_sorted_rows,
)

SKEWED_KEYS = ["hot"] * 5 + ["a", "b", None]


def day(offset):
    return None if offset is None else date(2025, 1, 1) + timedelta(days=offset)


def generate_random_intervals(rng, count):
    starts = [rng.randrange(200) for _ in range(count)]
    return [
        (
            rng.choice(SKEWED_KEYS),
            start,
            None if start % 61 == 60 else start + rng.randint(1, 6),
        )
        for start in starts
    ]


def test_merge_periods_combines_overlapping_and_adjacent_periods(spark):
    periods = generate_random_intervals(random.Random(1), 120) + [
        ("open", 5, None),
        ("open", 9, 12),
    ]
    df = create_small_df(
        spark,
        [(k, day(s), day(e)) for k, s, e in periods],
        "key string, start date, end date",
    )
    expected = []
    for key in {key for key, _, _ in periods}:
        key_periods = [
            (start, end or 999) for row_key, start, end in periods if row_key == key
        ]
        covered_days = {n for start, end in key_periods for n in range(start, end)}
        for merged_start in (n for n in covered_days if n - 1 not in covered_days):
            merged_end = next(
                n for n in range(merged_start, 1000) if n not in covered_days
            )
            count = sum(merged_start <= start < merged_end for start, _ in key_periods)
            expected.append(
                (
                    key,
                    day(merged_start),
                    None if merged_end == 999 else day(merged_end),
                    count,
                )
            )
    assert Counter(collect_sorted_rows(merge_periods(df, ["key"]))) == Counter(expected)


def test_merge_periods_does_not_treat_max_date_as_open_ended(spark):
    df = create_small_df(
        spark, [(1, day(0), date.max)], "key int, start date, end date"
    )
    assert collect_sorted_rows(merge_periods(df, ["key"])) == [(1, day(0), date.max, 1)]


@pytest.mark.parametrize("origin", ["2025-06-01", "1969-12-31 12:00"])
def test_sessionize_splits_only_when_max_gap_is_exceeded(spark, origin):
    rng = random.Random(2)
    max_gap = timedelta(minutes=30)
    events = [
        (
            rng.choice(SKEWED_KEYS),
            at(origin) + rng.randrange(150) * max_gap / 2 + rng.randint(-1, 1) * TICK,
        )
        for _ in range(200)
    ]
    expected = []
    for key in set(SKEWED_KEYS):
        sessions = []
        for ts in sorted(ts for row_key, ts in events if row_key == key):
            if not sessions or ts - sessions[-1][-1] > max_gap:
                sessions.append([])
            sessions[-1].append(ts)
        expected += [
            (key, session[0], session[-1] + max_gap, len(session))
            for session in sessions
        ]
    df = create_small_df(spark, events, "key string, ts timestamp_ntz")
    sessions_df = sessionize(df, ["key"], "ts", max_gap, {"n": F.count("*")})
    assert Counter(collect_sorted_rows(sessions_df)) == Counter(expected)


def test_active_totals_match_brute_force_daily_sums(spark):
    rng, cutoff = random.Random(3), 190
    periods = [
        (*period, rng.choice([None, -2, 5]))
        for period in generate_random_intervals(rng, 150)
    ]
    expected = [
        (
            key,
            day(n),
            sum(
                a or 0 for k, s, e, a in periods if k == key and s <= n < (e or cutoff)
            ),
        )
        for key in set(SKEWED_KEYS)
        for n in range(min(s for k, s, _, _ in periods if k == key), cutoff)
    ]
    df = create_small_df(
        spark,
        [(key, day(start), day(end), amount) for key, start, end, amount in periods],
        "key string, start date, end date, amount int",
    )
    totals_df = active_totals(df, ["key"], ["amount"], F.lit(day(cutoff)))
    assert Counter(collect_sorted_rows(totals_df)) == Counter(expected)


@pytest.mark.parametrize("percent", [1, 50, 90, 99, 100])
def test_lower_quantile_is_exact(spark, percent):
    rng = random.Random(4)
    rows = [
        (size, rng.randrange(-5, 40))
        for size in (1, 2, 10, 100, 101)
        for _ in range(size)
    ]
    expected = [(0, None)]
    for size in (1, 2, 10, 100, 101):
        values = sorted(value for key, value in rows if key == size)
        expected.append((size, values[-(-size * percent // 100) - 1]))
    df = create_small_df(spark, [*rows, (0, None), (2, None)], "key int, value int")
    counts_df = df.groupBy("key", "value").count()
    candidates_df = counts_df.withColumn(
        "mark", quantile_candidate(["key"], "value", percent)
    )
    assert Counter(
        collect_sorted_rows(candidates_df.groupBy("key").agg(F.min("mark")))
    ) == Counter(expected)
    bucketed_df = bucketed_quantile(
        counts_df.dropna(), ["key"], "value", percent, band_width=7
    )
    assert Counter(collect_sorted_rows(bucketed_df)) == Counter(expected[1:])


def test_version_ordering_ranks_null_lowest_and_nan_highest(spark):
    rows = [
        (1, None, "a"),
        (1, NAN, "b"),
        (1, 1e300, "c"),
        (2, 1.0, "z"),
        (2, 1.0, "é"),
    ]
    df = create_small_df(spark, rows, "key int, number double, text string")
    greatest_df = greatest_per_key(df, ["key"], ["number", "text"])
    least_df = least_per_key(df, ["key"], ["number", "text"])
    assert collect_sorted_rows(greatest_df.drop("number")) == [(1, "b"), (2, "é")]
    assert collect_sorted_rows(least_df.drop("number")) == [(1, "a"), (2, "z")]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    unsorted_df = session.range(5003).selectExpr("id * 37 % 5003 AS value")
    numbered_df = add_row_numbers(unsorted_df, ["value"], "position")
    assert len(numbered_df.inputFiles()) == 7
    assert sorted(collect_sorted_rows(numbered_df)) == [
        (value, value + 1) for value in range(5003)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("skew_join", [True, False])
def test_shuffle_lookup_matches_plain_join(spark, how, skew_join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", skew_join)
    skewed_df = session.range(600, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 5 > 0 THEN id END AS key", "id"
    )
    lookup_df = session.range(1, 300).selectExpr("int(id) AS key", "-id AS value")
    joined_df = lookup(skewed_df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_tables_equal(
        joined_df.toArrow(), skewed_df.join(lookup_df, ["key"], how).toArrow()
    )


def test_salted_lookup_distributes_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    duplicates_df = session.range(3200, numPartitions=16).selectExpr(
        "least(id + 7, 7) AS key"
    )
    joined_df = lookup(
        duplicates_df, session.range(100).selectExpr("id AS key"), ["key"]
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) <= 3200 / 4


def test_lookup_uses_single_pass_skew_join_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(80_000, numPartitions=16).selectExpr(
        "if(id % 50 = 0, id, 7) AS key", "id"
    )
    lookup_df = session.range(100).groupBy(F.col("id").alias("key")).count()
    totals_df = (
        lookup(skewed_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.expr("sum(id * count)"))
    )
    (plan,) = capture_executed_plans(session, totals_df.collect)
    assert "SortMergeJoin(skew=true)" in plan
    assert not capture_executed_plans(
        session, lambda: lookup(skewed_df, lookup_df, ["key"])
    )


def test_small_lookup_table_is_broadcast(spark):
    joined_df = lookup(spark.range(10**9), spark.range(10), ["id"])
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_resolve_roots_handles_deep_chains_and_excludes_cycles_and_orphans(spark):
    chain = [(n + 1, n) for n in range(70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101)]
    orphans = [(201, 200), (202, 201), (203, 202)]
    edges_df = create_small_df(
        spark, [*chain, *cycles, *orphans, (301, 300)], "node int, parent int"
    )
    resolved_df = resolve_roots(
        edges_df, create_small_df(spark, [(0,), (300,), (400,)], "root int")
    )
    assert sorted(collect_sorted_rows(resolved_df)) == [
        *((n, 0, n) for n in range(1, 71)),
        (301, 300, 1),
    ]


@pytest.mark.parametrize("steps", [0, 2, 8])
def test_population_projection_matches_stepwise_transitions(spark, steps):
    population_df = create_small_df(
        spark, [("a", 8), ("b", 0), ("c", 4)], "state string, size long"
    )
    transitions_df = create_small_df(
        spark,
        [("a", "a", 0.5), ("a", "b", 0.5), ("b", "b", 1.0), ("c", "a", 1.0)],
        "state string, next_state string, chance double",
    )
    sizes, expected = (8, 0, 4), []
    for _ in range(steps + 1):
        expected += sizes
        sizes = (sizes[0] / 2 + sizes[2], sizes[0] / 2 + sizes[1], 0)
    assert [
        size
        for _, _, size in collect_sorted_rows(
            project_population(population_df, transitions_df, steps)
        )
    ] == expected
