"""Tests that bound shuffle volume and rows per task for expensive jobs."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tallywind.fleet.queries import fill_missing_wind
from tallywind.operators import dealing
from tallywind.operators.checks import check_unique
from tallywind.operators.differences import diff_rows
from tallywind.plans import compaction, quarantine
from tallywind.plans.compaction import compact_events
from tallywind.plans.quarantine import validate_feed
from tallywind.product.queries import signup_funnel
from tallywind.quality.audit import audit
from tallywind.quality.rules import unique
from tallywind.sources.feeds import read_verified
from tallywind.warehouse.catalog import MODELS, open_models
from tests import support
from tests.feeds import at, make_valid_feeds, append_feed_file, write_feeds

NUM_ROWS = 6000
TIMESTAMPS = [at("2025-10-01") + timedelta(minutes=20 * i) for i in range(NUM_ROWS)]
EVENTS = [(f"E{i}", "U1", "login", ts, ts) for i, ts in enumerate(TIMESTAMPS)]
READINGS = [
    ("A1", ts, "up", 5.0 if i % 999 else None, ts) for i, ts in enumerate(TIMESTAMPS)
]


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write feeds with NUM_ROWS readings, NUM_ROWS distinct events and one duplicate event."""
    feeds = {**make_valid_feeds(), "events": EVENTS + EVENTS[:1], "telemetry": READINGS}
    return write_feeds(tmp_path_factory.mktemp("busy"), feeds)


def test_validation_checks_only_candidate_duplicate_keys(strict_spark, busy_dir):
    raw_df = read_verified(strict_spark, busy_dir, "events", origin=True)
    validated_df = validate_feed(
        raw_df, MODELS["stg_events"], open_models(strict_spark, busy_dir)
    )
    stages = support.capture_stage_metrics(strict_spark, validated_df.collect)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * NUM_ROWS
    rejected_df = validated_df.filter("reason IS NOT NULL").select(
        "raw.event_id", "reason"
    )
    assert support.collect_sorted_rows(rejected_df) == [("E0", "duplicate")]


def test_validation_does_not_shuffle_rows_with_unique_keys(strict_spark, busy_dir):
    raw_df = read_verified(strict_spark, busy_dir, "events", origin=True)
    validated_df = validate_feed(
        raw_df, MODELS["stg_events"], open_models(strict_spark, busy_dir)
    )
    stages = support.capture_stage_metrics(strict_spark, validated_df.collect)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 10
    assert validated_df.count() == NUM_ROWS + 1


def test_writing_skewed_day_bounds_rows_per_task(strict_spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quarantine, "ROWS_PER_PART", 1000)
    # Synthetic data: one day with a heavily duplicated event, a key conflict and rows with nulls.
    ts = TIMESTAMPS[0]
    skewed_rows = [(f"E{i}", "U1", "login", ts, ts) for i in range(NUM_ROWS)]
    invalid_rows = [
        ("E1", "U2", "login", TIMESTAMPS[-1], ts),
        ("E2", None, "login", ts, ts),
        ("E3", "U1", "login", None, ts),
        (None, "U1", "login", ts, ts),
    ]
    source_dir = write_feeds(
        tmp_path,
        {
            **make_valid_feeds(),
            "events": skewed_rows + skewed_rows[:1] * 1500 + invalid_rows,
        },
    )
    warehouse = tmp_path / "warehouse"
    quarantine.build_warehouse_quarantined(strict_spark, source_dir, str(warehouse))

    valid_events = support.read_published_model(strict_spark, warehouse, "stg_events")
    assert support.collect_sorted_rows(valid_events) == sorted(
        row[:-1] for row in skewed_rows if row[0] != "E1"
    )
    rejected_events = pq.read_table(warehouse / "quarantine_events")
    assert sorted(rejected_events["source_row"].to_pylist()) == [
        1,
        *range(NUM_ROWS, NUM_ROWS + 1504),
    ]
    files = (warehouse / "stg_events").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 1000


def test_diff_shuffles_only_changed_days(strict_spark, busy_dir):
    after = read_verified(strict_spark, busy_dir, "events")
    before = after.filter("event_id != 'E0'").replace("E77", None, "event_id")
    diff_df = diff_rows(before, after, dated_by="event_ts")
    stages = support.capture_stage_metrics(strict_spark, diff_df.collect)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < NUM_ROWS
    assert support.collect_sorted_rows(diff_df) == support.collect_sorted_rows(
        diff_rows(before, after)
    )
    assert diff_df.count() == 3


def test_signup_funnel_plan_has_no_sort(strict_spark, odd_dir):
    plans = support.capture_executed_plans(
        strict_spark, lambda: signup_funnel(strict_spark, odd_dir).count()
    )
    assert list(support.find_executed_nodes(plans, "Exchange"))
    assert not list(support.find_executed_nodes(plans, "Sort"))


def test_compaction_does_not_shuffle_full_rows(spark, tmp_path):
    source_dir = tmp_path / "daily loads"
    source_dir.mkdir()
    for offset in range(0, NUM_ROWS, 500):
        append_feed_file(source_dir, "events", EVENTS[offset : offset + 500])
    table_dir = str(source_dir / "raw_events.parquet")
    monthly_stats = []
    plans = support.capture_executed_plans(
        spark, lambda: monthly_stats.extend(compact_events(spark, table_dir).take(9))
    )
    assert not any(
        "event_type#" in node for node in support.find_executed_nodes(plans, "Exchange")
    )
    assert sum(row.distinct_ids for row in monthly_stats) == NUM_ROWS
    assert [row.file_count for row in monthly_stats] == [1, 1, 1]


@pytest.mark.parametrize("rows_per_load", [72, NUM_ROWS])
@pytest.mark.parametrize("files_needed", [1, 2])
def test_compaction_sorts_large_partition_in_chunks(
    spark, tmp_path, monkeypatch, rows_per_load, files_needed
):
    monkeypatch.setattr(compaction, "ROWS_PER_SORT", 300, raising=False)
    source_dir = tmp_path / "daily loads"
    events = EVENTS[: 72 * 20]
    for offset in range(0, len(events), rows_per_load):
        append_feed_file(
            source_dir, "events", events[offset : offset + rows_per_load][::-1]
        )
    # Synthetic data: many duplicates at one timestamp, late duplicates and rows with nulls.
    incomplete_rows = [
        (None, None, None, TIMESTAMPS[9], TIMESTAMPS[-1]),
        ("E", "U1", " Login", None, TIMESTAMPS[-1]),
    ]
    extra_batches = [EVENTS[500:501] * 150] * 4 + [events[::100] + incomplete_rows]
    for rows in extra_batches:
        append_feed_file(source_dir, "events", rows)
    table_dir = source_dir / "raw_events.parquet"
    target_bytes = (
        sum(file.stat().st_size for file in table_dir.iterdir()) // files_needed + 1
    )
    rows_before = support.collect_sorted_rows(pq.read_table(table_dir))

    stages = support.capture_stage_metrics(
        spark, lambda: compact_events(spark, str(table_dir), target_bytes)
    )
    sort_stages = [
        stage
        for stage in stages
        if stage.peakExecutionMemory() and stage.outputRecords()
    ]
    assert max(stage.outputRecords() / stage.numTasks() for stage in sort_stages) <= 300
    assert (
        support.collect_sorted_rows(pq.read_table(table_dir, partitioning=None))
        == rows_before
    )
    files = list(table_dir.glob("month_start=2025-10-01/*.parquet"))
    assert len(files) == files_needed
    for file in files:
        timestamps = pq.ParquetFile(file).read()["event_ts"].to_pylist()
        assert timestamps == sorted(timestamps)


@pytest.fixture
def rows_per_task(strict_spark, monkeypatch):
    """Scale down task size and return a function that measures an action's shuffle reads.

    The function returns the highest per-stage average of shuffle records read per task.
    """
    monkeypatch.setattr(dealing, "FILE_BYTES_PER_TASK", 4096)

    def measure(action):
        stages = support.capture_stage_metrics(strict_spark, action)
        return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)

    return measure


def test_check_unique_bounds_rows_per_task(strict_spark, busy_dir, rows_per_task):
    duplicates_df = check_unique(
        read_verified(strict_spark, busy_dir, "events"), "event_id"
    )
    assert rows_per_task(duplicates_df.collect) < NUM_ROWS / 10
    assert support.collect_sorted_rows(duplicates_df) == [("E0", 2)]


def test_fill_missing_wind_bounds_rows_per_task(strict_spark, busy_dir, rows_per_task):
    filled_df = fill_missing_wind(strict_spark, busy_dir)
    assert rows_per_task(filled_df.collect) < NUM_ROWS / 10
    support.assert_matches_sql(filled_df, busy_dir, "fill_missing_wind")


def test_uniqueness_audit_bounds_rows_per_task(strict_spark, busy_dir, rows_per_task):
    events = read_verified(strict_spark, busy_dir, "events")
    check = unique("event_id")
    results = []
    assert (
        rows_per_task(lambda: results.append(audit(events, [check], {})))
        < NUM_ROWS / 10
    )
    assert (results[0].row_count, results[0].failures) == (NUM_ROWS + 1, {check: 1})
