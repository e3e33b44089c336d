"""Tests for failed-check tracing, build comparison, event compaction and telemetry-based MTTR."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from tallywind.operators.differences import diff_rows
from tallywind.plans import compaction
from tallywind.plans.compaction import compact_events
from tallywind.plans.comparison import KEYS, compare_builds, compare_warehouses
from tallywind.plans.recovery import mttr_from_telemetry
from tallywind.plans.tracing import failed_check_rows, failures_of_check
from tallywind.sources.files import Files
from tallywind.sources.tables import create_small_df
from tallywind.warehouse.catalog import open_models
from tallywind.warehouse.stored import MODEL_TIME_COLUMNS, read_warehouse, replace_model
from tests.feeds import (
    NAN,
    arrow_table,
    at,
    make_valid_feeds,
    append_feed_file,
    make_edge_case_feeds,
    write_feeds,
)
from tests.support import get_data_file_mtimes, stopped_at, collect_sorted_rows


def test_mttr_requires_only_telemetry_and_assets(spark, tmp_path):
    down_hours = [
        ("A1", "01 01"),
        ("A1", "01 23"),
        ("A1", "02 00"),
        ("A1", "02 01"),
        ("A9", "01 05"),
    ]
    readings = [
        (asset_id, at(f"2026-01-{hour}:00"), "Down", None, None)
        for asset_id, hour in down_hours
    ]
    extract = arrow_table("telemetry", readings).drop_columns("loaded_at")
    pq.write_table(extract, tmp_path / "telemetry.parquet")
    append_feed_file(
        tmp_path, "assets", [(f"A{n}", "Turbine", "channel", None, 5) for n in range(4)]
    )
    for _ in range(2):
        mart = mttr_from_telemetry(spark, str(tmp_path), str(tmp_path / "out"))
    expected = [(date(2026, 1, 1), "channel", "turbine", 2.0, 2, 4, 50.0)]
    assert (
        collect_sorted_rows(mart)
        == collect_sorted_rows(pq.read_table(tmp_path / "out/mart_mttr_region_daily"))
        == expected
    )
    assert len(pq.read_table(tmp_path / "out/derived_incidents")) == 3


def test_failed_checks_report_rows_values_and_keys_until_fixed(
    spark, clean_dir, tmp_path
):
    feeds = make_valid_feeds()
    day = at("2026-01-05")
    output_dir = tmp_path / "out"
    feeds["events"].append(("E1", "U7", "Jump", day, day))
    feeds["telemetry"] += feeds["telemetry"][:1] * 2
    source_dir = write_feeds(tmp_path / "source", feeds)
    assert collect_sorted_rows(
        failed_check_rows(spark, source_dir, str(output_dir))
    ) == [
        ("fct_asset_uptime_hourly", "unique_grain", "*", "A1", day, None, 3),
        ("fct_usage_daily", "relationships", "user_id", "U7", day, None, 1),
        ("stg_events", "accepted_values", "event_type", None, None, "jump", 1),
        ("stg_events", "unique", "event_id", None, None, "E1", 2),
    ]
    expected_orphans = [("relationships", "user_id", 1, "U7", day.date(), 1, 0, 0, 1)]
    assert (
        collect_sorted_rows(pq.read_table(output_dir / "failures_fct_usage_daily"))
        == expected_orphans
    )
    failures_df = failures_of_check(
        spark, source_dir, "fct_usage_daily", "relationships:user_id"
    )
    assert collect_sorted_rows(failures_df) == expected_orphans

    assert failed_check_rows(spark, clean_dir, str(output_dir)).isEmpty()
    assert len(pq.read_table(output_dir / "failures_fct_usage_daily")) == 0


@pytest.mark.parametrize(
    ("model", "check"), [("users", "unique:user_id"), ("dim_user", "range")]
)
def test_unknown_model_or_check_raises(spark, clean_dir, model, check):
    with pytest.raises(ValueError, match="unknown"):
        failures_of_check(spark, clean_dir, model, check)


def test_keyed_diff_tolerates_rounding_and_keyless_diff_counts_duplicates(spark):
    schema = "id int, value double"
    before = create_small_df(
        spark, [(None, NAN), (1, 1e12), (2, 0.0), (3, None), (4, 1.0)], schema
    )
    after = create_small_df(
        spark, [(None, NAN), (1, 1e12 + 1), (2, 1e-8), (3, 1.0), (5, 1.0)], schema
    )
    keyed_diff = diff_rows(before, after, ["id"]).select(
        "change", "before.id", "after.value"
    )
    assert collect_sorted_rows(keyed_diff) == [
        ("added", None, 1.0),
        ("changed", 2, 1e-8),
        ("changed", 3, 1.0),
        ("removed", 4, None),
    ]
    keyless_diff = diff_rows(before, before.union(before).union(before))
    assert (
        collect_sorted_rows(keyless_diff.select("change", "copies"))
        == [("added", 2)] * 5
    )


def test_diff_detects_file_appended_to_same_directory(spark, tmp_path):
    snapshots = []
    for event in make_valid_feeds()["events"][:2]:
        append_feed_file(tmp_path, "events", [event])
        snapshots.append(spark.read.parquet(str(tmp_path / "raw_events.parquet")))
    assert collect_sorted_rows(
        diff_rows(*snapshots).select("change", "after.event_id")
    ) == [("added", "E2")]


@pytest.mark.parametrize("late_time", [None, at("2026-01-30")])
def test_compare_builds_matches_diff_of_two_full_builds(spark, tmp_path, late_time):
    # Synthetic data: late-arriving duplicates, nulls, and readings that differ only in wind speed.
    early_feeds = make_valid_feeds()
    day = at("2026-01-05")
    loaded_at = at("2026-02-01")
    early_feeds["events"].append(("E4", "U1", "login", None, day))
    late_feeds = {
        "events": [
            (*early_feeds["events"][0][:-1], loaded_at),
            ("E5", None, "login", late_time, loaded_at),
        ],
        "telemetry": [
            ("A1", day, "down", wind_speed, loaded_at)
            for wind_speed in (9.0, 9.0, None, NAN)
        ],
    }
    full_feeds = {
        feed: rows + late_feeds.get(feed, []) for feed, rows in early_feeds.items()
    }
    source_dirs = write_feeds(tmp_path / "early", early_feeds), write_feeds(
        tmp_path / "whole", full_feeds
    )
    summary = compare_builds(spark, source_dirs[1], str(tmp_path))
    counts = {row.model: (row.rows_before, row.rows_after) for row in summary.collect()}

    before, after = (open_models(spark, source_dir) for source_dir in source_dirs)
    for name in MODEL_TIME_COLUMNS:
        expected_diff = diff_rows(before[name], after[name], KEYS.get(name, ()))
        expected_diff.write.parquet(str(tmp_path / name))
        actual, expected = (
            pq.read_table(tmp_path / table_name)
            for table_name in (f"changes_{name}", name)
        )
        assert str(collect_sorted_rows(actual)) == str(collect_sorted_rows(expected))
        assert counts[name] == (before[name].count(), after[name].count())


def test_compare_warehouses_reports_changes_without_modifying_input(
    spark, warehouse_dir, tmp_path
):
    users = read_warehouse(spark, warehouse_dir)["dim_user"].fillna({"country": "DK"})
    replace_model("dim_user", users, str(tmp_path / "other"))
    mtimes_before = get_data_file_mtimes(warehouse_dir)
    summary = collect_sorted_rows(
        compare_warehouses(spark, warehouse_dir, str(tmp_path / "other"), str(tmp_path))
    )
    assert {("dim_user", 2, 2, 0, 0, 1), ("stg_events", 3, 0, 0, 3, 0)} < set(summary)
    (change,) = pq.read_table(tmp_path / "changes_dim_user").to_pylist()
    assert (change["before"]["country"], change["after"]["country"]) == (None, "DK")
    assert get_data_file_mtimes(warehouse_dir) == mtimes_before


@pytest.fixture
def store(tmp_path):
    for part in range(6):
        append_feed_file(tmp_path, "events", make_edge_case_feeds()["events"][part::6])
    return tmp_path / "raw_events.parquet"


def count_stored_rows(table_dir):
    return Counter(
        row
        for name in get_data_file_mtimes(table_dir)
        for row in collect_sorted_rows(pq.ParquetFile(table_dir / name).read())
    )


def test_compaction_preserves_rows_and_rewrites_only_changed_partitions(spark, store):
    row_counts = count_stored_rows(store)
    monthly_stats = collect_sorted_rows(compact_events(spark, str(store)))
    assert count_stored_rows(store) == row_counts
    assert len(get_data_file_mtimes(store)) == len(monthly_stats)
    for month, *stats in monthly_stats:
        month_rows = [
            row
            for row in row_counts.elements()
            if (row[3] and row[3].date().replace(day=1)) == month
        ]
        event_ids, load_times = {row[0] for row in month_rows} - {None}, [
            row[4] for row in month_rows
        ]
        assert stats == [
            len(month_rows),
            len(event_ids),
            len({ts.date() for ts in load_times}),
            max(load_times),
            1,
        ]

    mtimes_before = get_data_file_mtimes(store)
    late_event = ("E", "U", "login", at("2025-03-01"), at("2026-02-01"))
    append_feed_file(store.parent, "events", [late_event])
    compact_events(spark, str(store))
    assert count_stored_rows(store) == row_counts + Counter([late_event])
    rewritten_partitions = {
        name.split("/")[0]
        for name, _ in mtimes_before.items() ^ get_data_file_mtimes(store).items()
    }
    assert rewritten_partitions == {"month_start=2025-03-01"}


def test_target_file_size_controls_file_count(spark, store):
    row_counts = count_stored_rows(store)
    small_file_stats, large_file_stats = (
        collect_sorted_rows(compact_events(spark, str(store), size))
        for size in (2000, 10**9)
    )
    assert (
        max(row[-1] for row in small_file_stats)
        > 2
        >= max(row[-1] for row in large_file_stats)
    )
    assert count_stored_rows(store) == row_counts


@pytest.mark.parametrize(
    "moved", ["/draft", "part-", "ready/month_start=2025-11", "_superseded"]
)
@pytest.mark.parametrize("after", [False, True])
def test_interrupted_compaction_recovers_without_data_loss_or_duplication(
    spark, store, moved, after
):
    compact_events(spark, str(store))
    append_feed_file(store.parent, "events", make_edge_case_feeds(seed=5)["events"])
    row_counts = count_stored_rows(store)
    with stopped_at(
        Files, "move", when=lambda _, source, target: moved in source, after=after
    ):
        compact_events(spark, str(store))
    compact_events(spark, str(store))
    assert count_stored_rows(store) == row_counts
    assert all(name.startswith("month_start=") for name in get_data_file_mtimes(store))


def test_failed_verification_leaves_original_files_unchanged(spark, store, monkeypatch):
    mtimes_before = get_data_file_mtimes(store)
    list_files = compaction.file_paths
    monkeypatch.setattr(compaction, "file_paths", lambda *args: list_files(*args)[1:])
    with pytest.raises(OSError, match="do not hold the rows"):
        compact_events(spark, str(store))
    assert get_data_file_mtimes(store) == mtimes_before
