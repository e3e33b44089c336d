"""Test the outputs and failure handling of the bronze landing, warehouse build and daily jobs."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from tallywind.plans import daily
from tallywind.plans.build import build_warehouse
from tallywind.plans.daily import daily_full_run
from tallywind.plans.landing import land_bronze
from tallywind.plans.quarantine import build_warehouse_quarantined, validate_feed
from tallywind.revenue.queries import apply_plan_changes
from tallywind.sources.feeds import WAREHOUSE_FEEDS, SchemaError, read_verified
from tallywind.warehouse import stored
from tallywind.warehouse.catalog import MODELS, open_models
from tests.feeds import (
    at,
    make_valid_feeds,
    append_feed_file,
    to_nanosecond_timestamps,
    write_feeds,
)
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_tables_equal,
    connect_duckdb,
    find_executed_nodes,
    get_physical_plan,
    capture_executed_plans,
    stopped_at,
    read_published_model,
    collect_sorted_rows,
)


def test_landing_is_idempotent_and_matches_source(spark, odd_dir, tmp_path):
    for _ in range(2):
        land_bronze(spark, odd_dir, str(tmp_path))
    for feed in WAREHOUSE_FEEDS:
        bronze_df = spark.read.parquet(str(tmp_path / feed)).drop("date_day")
        assert_tables_equal(
            bronze_df.toArrow(), pq.read_table(f"{odd_dir}/raw_{feed}.parquet")
        )
    assert (tmp_path / "telemetry" / "date_day=2025-12-28").is_dir()


def test_landing_without_arrival_times_requires_opt_in(spark, tmp_path):
    source_dir = write_feeds(tmp_path, make_valid_feeds())
    path = f"{source_dir}/raw_events.parquet"
    pq.write_table(pq.read_table(path).drop_columns("loaded_at"), path)
    with pytest.raises(SchemaError, match="loaded_at"):
        land_bronze(spark, source_dir)
    assert collect_sorted_rows(land_bronze(spark, source_dir, arrival=False))[1][
        :2
    ] == ("events", 3)


@pytest.mark.parametrize(
    "job", [land_bronze, build_warehouse, build_warehouse_quarantined]
)
def test_schema_error_names_file_with_missing_column(spark, tmp_path, job):
    for feed, rows in make_valid_feeds().items():
        append_feed_file(tmp_path, feed, rows)
    feed_dir = tmp_path / "raw_telemetry.parquet"
    pq.write_table(
        pq.read_table(feed_dir).drop_columns("status"), feed_dir / "short.parquet"
    )
    with pytest.raises(SchemaError, match="short.parquet lacks the columns status"):
        job(spark, str(tmp_path))


def test_landing_writes_nothing_if_any_feed_is_missing_a_column(spark, tmp_path):
    source_dir = write_feeds(tmp_path / "source", make_valid_feeds())
    path = f"{source_dir}/raw_incidents.parquet"
    pq.write_table(pq.read_table(path).drop_columns("cause"), path)
    with pytest.raises(SchemaError, match="cause"):
        land_bronze(spark, source_dir, str(tmp_path / "bronze"))
    assert not (tmp_path / "bronze").exists()


@pytest.mark.parametrize("name", stored.MODEL_TIME_COLUMNS)
def test_date_filter_prunes_partitions_of_large_models(spark, warehouse_dir, name):
    filtered_df = stored.read_warehouse(spark, warehouse_dir)[name].filter(
        "date_day = '2026-01-06'"
    )
    assert "PartitionFilters: [isnotnull(date_day" in get_physical_plan(filtered_df)
    days_df = filtered_df.selectExpr(
        f"string(to_date({stored.MODEL_TIME_COLUMNS[name]}))"
    ).distinct()
    assert collect_sorted_rows(days_df) == [("2026-01-06",)]


def test_failed_task_is_retried_once(spark, odd_dir, tmp_path, monkeypatch):
    def fail_once(*_):
        monkeypatch.undo()
        raise SimulatedJobFailure

    monkeypatch.setattr(daily, "land_feeds", fail_once)
    assert daily_full_run(spark, odd_dir, str(tmp_path), retry_delay=0).count() == 25


def test_nothing_is_built_if_landing_fails(spark, clean_dir, tmp_path):
    with stopped_at(daily, "land_feeds"):
        daily_full_run(spark, clean_dir, str(tmp_path), retry_delay=0)
    assert not (tmp_path / "warehouse").exists()


def test_quarantine_detects_duplicates_across_files_with_different_timestamp_units(
    spark, tmp_path
):
    for feed, rows in make_valid_feeds().items():
        append_feed_file(tmp_path, feed, rows)
    feed_dir = tmp_path / "raw_events.parquet"
    pq.write_table(
        to_nanosecond_timestamps(pq.read_table(feed_dir)), feed_dir / "nanos.parquet"
    )
    assert ("stg_events", 3, 3) in collect_sorted_rows(
        build_warehouse_quarantined(spark, str(tmp_path))
    )


def test_validation_is_independent_of_partitioning_and_shuffles_full_rows_once(
    strict_spark, odd_dir
):
    raw_df = read_verified(strict_spark, odd_dir, "events", origin=True)
    args = raw_df, MODELS["stg_events"], open_models(strict_spark, odd_dir)
    whole_days_df = validate_feed(*args)
    split_days_df = validate_feed(*args, rows_per_part=20)
    assert Counter(split_days_df.collect()) == Counter(whole_days_df.collect())
    shuffles = list(
        find_executed_nodes(
            capture_executed_plans(strict_spark, validate_feed(*args).collect),
            "Exchange",
        )
    )
    assert ["event_type#" in shuffle for shuffle in shuffles] == [False, True]


def test_plan_changes_are_idempotent_and_unapplied_changes_are_quarantined(
    spark, tmp_path
):
    change_date = at("2026-01-10")
    changes = [
        ("N1", "S1", "PRO", change_date),
        ("N1", "S1", "PRO", change_date),
        ("N2", "S1", "pro", change_date),
        ("N3", "N1", "pro", change_date),
        ("N4", "S2", "pro", None),
        ("S2", "S1", "pro", at("2026-01-07")),
    ]
    source_dir = write_feeds(
        tmp_path / "source", {**make_valid_feeds(), "plan_changes": changes}
    )
    for _ in range(2):
        history_df = apply_plan_changes(spark, source_dir, str(tmp_path))
        assert collect_sorted_rows(
            history_df.select("subscription_id", "end_date", "price_gbp")
        ) == [
            ("N1", None, 50),
            ("S1", change_date.date(), 20),
            ("S2", None, 1200),
        ]
    unapplied = pq.read_table(tmp_path / "unapplied_plan_changes")
    assert collect_sorted_rows(unapplied.select(["new_subscription_id", "reason"])) == [
        ("N2", "lost_to_earlier_request"),
        ("N3", "unknown_old_subscription"),
        ("N4", "missing_change_date"),
        ("S2", "already_in_history"),
    ]
