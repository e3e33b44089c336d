"""Test that incremental loads are exactly-once regardless of batch boundaries or failures."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallywind.plans.backfill import backfill_uptime_daily
from tallywind.plans.incremental import (
    merge_usage_daily,
    upsert_incidents,
    upsert_telemetry,
)
from tallywind.sources.files import Files
from tallywind.sources.merged import MergedTable, make_sum_combiner
from tallywind.sources.tables import create_small_df
from tests.feeds import arrow_table, at, append_feed_file, make_edge_case_feeds
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    stopped_at,
    collect_sorted_rows,
)

SCHEMA = "day date, n bigint"
FIRST = date(2025, 1, 1)
SECOND = date(2025, 1, 2)
THIRD = date(2025, 1, 3)


@pytest.fixture
def counts(spark, tmp_path):
    return MergedTable(spark, str(tmp_path / "counts"), SCHEMA, "day")


@pytest.fixture
def add(spark, counts):
    def merge_batch(batch_id, *days):
        changes_df = create_small_df(spark, [(day, 1) for day in days], SCHEMA)
        counts.merge(batch_id, changes_df, make_sum_combiner(["day"]))

    return merge_batch


def test_merge_is_idempotent_and_preserves_unaffected_partitions(counts, add, tmp_path):
    add("a", FIRST, SECOND, None)
    mtimes_before = get_data_file_mtimes(tmp_path / "counts" / f"day={FIRST}")
    for batch_id in "abb":
        add(batch_id, SECOND, THIRD, None)
    assert collect_sorted_rows(counts.read()) == [
        (FIRST, 1),
        (SECOND, 2),
        (THIRD, 1),
        (None, 2),
    ]
    assert (
        get_data_file_mtimes(tmp_path / "counts" / f"day={FIRST}")
        == mtimes_before
        != {}
    )
    assert not list((tmp_path / "counts" / "_pending").iterdir())


@pytest.mark.parametrize(
    ("step", "after"),
    [("move", False), ("move", True), ("replace", True), ("write_text", False)],
)
@pytest.mark.parametrize("earlier_batches", ["", "a"])
def test_retried_merge_applies_once_despite_intervening_batch(
    counts, add, earlier_batches, step, after
):
    for batch_id in earlier_batches:
        add(batch_id, FIRST)
    with stopped_at(Files, step, after=after):
        add("b", FIRST, SECOND)
    add("c", FIRST)
    add("b", FIRST, SECOND)
    assert collect_sorted_rows(counts.read()) == [
        (FIRST, 2 + len(earlier_batches)),
        (SECOND, 1),
    ]


def test_recovers_from_interrupted_partition_swap_without_data_loss(counts, add):
    add("a", FIRST)
    with stopped_at(
        Files, "_rename", when=lambda _, source, target: "ready-b/" in str(source)
    ):
        add("b", FIRST)
    counts.recover()
    assert collect_sorted_rows(counts.read()) == [(FIRST, 2)]
    assert counts.finished_batches() == ["a", "b"]


parametrize_incremental_jobs = pytest.mark.parametrize(
    ("job", "feed"),
    [
        (merge_usage_daily, "events"),
        (upsert_telemetry, "telemetry"),
        (upsert_incidents, "incidents"),
    ],
)


@parametrize_incremental_jobs
def test_loads_out_of_order_files_with_overlapping_arrival_times(
    spark, tmp_path, job, feed
):
    rows = make_edge_case_feeds(seed=4)[feed]
    cutoff = at("2026-01-01")
    late_rows = [row for row in rows if row[-1] >= cutoff]
    early_rows = [row for row in rows if row[-1] < cutoff]
    for batch in (late_rows[::2], late_rows[1::2], early_rows):
        result_df = job(
            spark, append_feed_file(tmp_path, feed, batch), str(tmp_path / "tables")
        )
    assert_matches_sql(result_df, str(tmp_path), job.__name__)


def test_rewritten_or_expired_files_do_not_drop_or_duplicate_events(spark, tmp_path):
    events = [
        ("E", "U1", "login", at(f"2026-01-0{day}"), at("2026-01-09"))
        for day in (1, 2, 3)
    ]
    first_file = tmp_path / "raw_events.parquet" / "part-0.parquet"

    def merge_and_collect_counts():
        usage_df = merge_usage_daily(spark, str(tmp_path), str(tmp_path / "tables"))
        return collect_sorted_rows(usage_df.selectExpr("day(date_day)", "event_count"))

    append_feed_file(tmp_path, "events", events[:2])
    assert merge_and_collect_counts() == [(1, 1), (2, 1)]
    pq.write_table(arrow_table("events", events), first_file)
    append_feed_file(tmp_path, "events", events[2:])
    assert merge_and_collect_counts() == [(1, 1), (2, 1), (3, 2)]
    first_file.with_name("part-1.parquet").unlink()
    assert merge_and_collect_counts() == [(1, 1), (2, 1), (3, 2)]
    pq.write_table(arrow_table("events", events[:1] * 9), first_file)
    with pytest.raises(ValueError, match="no longer has all merged events"):
        merge_and_collect_counts()


@parametrize_incremental_jobs
def test_interrupted_load_resumes_with_different_batch_boundaries(
    spark, tmp_path, job, feed
):
    rows = make_edge_case_feeds(seed=2)[feed]
    cutoff = at("2025-12-31")
    output_dir = str(tmp_path / "tables")
    source_dir = append_feed_file(
        tmp_path, feed, [row for row in rows if row[-1] < cutoff]
    )
    job(spark, source_dir, output_dir, cuts=[])

    append_feed_file(tmp_path, feed, [row for row in rows if row[-1] >= cutoff])
    with stopped_at(Files, "replace", after=True):
        job(spark, source_dir, output_dir, cuts=[at("2026-01-02")])
    result_df = job(
        spark, source_dir, output_dir, cuts=[at("2025-12-29"), at("2026-01-01")]
    )
    assert_matches_sql(result_df, source_dir, job.__name__)

    mtimes_before = get_data_file_mtimes(output_dir)
    job(spark, source_dir, output_dir)
    assert get_data_file_mtimes(output_dir) == mtimes_before


def test_upsert_moves_sole_incident_out_of_weekly_partition(spark, tmp_path):
    versions = [
        (
            "I1",
            "A1",
            at("2025-11-03"),
            at("2025-11-04"),
            24,
            "low",
            "network",
            at("2025-12-01"),
        ),
        (
            "I1",
            "A1",
            at("2025-12-03"),
            at("2025-12-04"),
            24,
            "low",
            None,
            at("2026-01-02"),
        ),
    ]
    assert (
        collect_sorted_rows(
            upsert_incidents(spark, append_feed_file(tmp_path, "incidents", versions))
        )
        == versions[1:]
    )


def test_backfill_matches_full_rebuild_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    source_dir = append_feed_file(
        tmp_path, "telemetry", make_edge_case_feeds()["telemetry"]
    )
    table_dir = tmp_path / "uptime_daily"
    backfill_uptime_daily(spark, source_dir, str(tmp_path))
    mtimes_before = get_data_file_mtimes(table_dir)
    backfill_uptime_daily(spark, source_dir, str(tmp_path))
    assert get_data_file_mtimes(table_dir) == mtimes_before

    append_feed_file(
        tmp_path,
        "telemetry",
        [("A3", at("2025-12-28 05:00"), "up", 1.0, at("2026-02-01"))],
    )
    report_df = backfill_uptime_daily(spark, source_dir, str(tmp_path))

    assert_matches_sql(report_df, source_dir, "backfill_uptime_daily")
    rewritten_partitions = {
        path.split("/")[0]
        for path in mtimes_before.keys() ^ get_data_file_mtimes(table_dir).keys()
    }
    assert rewritten_partitions == {"date_day=2025-12-28"}
    columns = ["asset_id", "date_day", "uptime_pct", "downtime_hours", "total_hours"]
    stored_df = spark.read.parquet(str(table_dir)).select(*columns)
    assert_matches_sql(stored_df, source_dir, "fct_asset_uptime_daily")
