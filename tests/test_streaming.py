"""Streams end with the batch answer, whatever the order of arrival, the cuts and the restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tallywind.sources.appended import AppendedTable
from tallywind.sources.feeds import SchemaError
from tallywind.sources.merged import MergedTable
from tallywind.streaming import events, outages, telemetry
from tallywind.streaming.runner import Pace
from tests.feeds import (
    arrow_table,
    at,
    make_valid_feeds,
    append_feed_file,
    to_nanosecond_timestamps,
    make_edge_case_feeds,
)
from tests.support import assert_matches_sql, stopped_at, collect_sorted_rows

MERGE = (MergedTable, "merge")
APPEND = (AppendedTable, "append")
ONE_FILE_PER_TRIGGER = Pace(max_files=1)


def make_downtime_rows(*hours):
    return [("A1", at(hour), "down", None, at("2026-02-01")) for hour in hours]


@pytest.mark.parametrize(
    ("job", "streamed", "last_step"),
    [
        (events.stream_ingest_events, ["events"], APPEND),
        (events.stream_daily_active_users, ["events"], APPEND),
        (events.stream_daily_active_users, ["events"], MERGE),
        (telemetry.stream_region_uptime, ["telemetry"], MERGE),
        (telemetry.stream_quality_monitor, ["telemetry"], MERGE),
        (telemetry.stream_asset_status, ["telemetry"], MERGE),
        (outages.stream_outages, ["telemetry"], MERGE),
        (outages.stream_incident_evidence, ["telemetry", "incidents"], APPEND),
    ],
)
def test_shuffled_batches_with_a_stop_after_writing(
    spark, tmp_path, job, streamed, last_step
):
    feeds = make_edge_case_feeds(seed=3)
    output_dir = str(tmp_path / "tables")
    source_dir = append_feed_file(tmp_path, "assets", feeds["assets"])

    def deliver_part(part):
        for feed in streamed:
            append_feed_file(source_dir, feed, feeds[feed][part::3])

    deliver_part(0)
    job(spark, source_dir, output_dir)
    deliver_part(1)
    deliver_part(2)
    with stopped_at(
        *last_step, when=lambda _, batch, *rest: int(batch) > 0, after=True
    ):
        job(spark, source_dir, output_dir, ONE_FILE_PER_TRIGGER)
    assert_matches_sql(
        job(spark, source_dir, output_dir, ONE_FILE_PER_TRIGGER),
        source_dir,
        job.__name__,
    )


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (events.stream_ingest_events, "events"),
        (events.stream_daily_active_users, "events"),
        (telemetry.stream_region_uptime, "telemetry"),
        (telemetry.stream_quality_monitor, "telemetry"),
        (telemetry.stream_asset_status, "telemetry"),
        (outages.stream_outages, "telemetry"),
        (outages.stream_incident_evidence, "incidents"),
    ],
)
def test_any_layout_and_time_unit_is_read_but_no_file_without_a_column(
    spark, tmp_path, job, streamed
):
    plain = tmp_path / "plain"
    nested = tmp_path / "by day"
    output_dir = str(tmp_path / "tables")
    for feed, rows in make_valid_feeds().items():
        append_feed_file(plain, feed, rows)
        halves = arrow_table(feed, rows[::2]), to_nanosecond_timestamps(
            arrow_table(feed, rows[1::2])
        )
        for day, half in enumerate(halves, 1):
            (nested / feed / f"load_day=2026-01-0{day}").mkdir(parents=True)
            pq.write_table(
                half, nested / feed / f"load_day=2026-01-0{day}" / "part[0].parquet"
            )
    assert_matches_sql(job(spark, str(nested), output_dir), plain, job.__name__)

    short = arrow_table(streamed, make_valid_feeds()[streamed]).remove_column(2)
    pq.write_table(short, nested / streamed / "load_day=2026-01-02" / "short.parquet")
    with pytest.raises(SchemaError, match="short.parquet lacks the columns"):
        job(spark, str(nested), output_dir)


def test_before_the_first_file_every_asset_is_never_seen(spark, tmp_path):
    (tmp_path / "raw_telemetry").mkdir()
    board = telemetry.stream_asset_status(
        spark, append_feed_file(tmp_path, "assets", make_valid_feeds()["assets"])
    )
    assert collect_sorted_rows(board) == [
        ("A1", None, "never_seen"),
        ("A2", None, "never_seen"),
    ]


def test_unusable_events_are_set_aside_unchanged(spark, tmp_path):
    now = at("2026-01-01")
    rejected = [
        ("E1", "U1", " NaN", now, now, "unusable_event_type"),
        ("E2", None, "LOGIN", now, now, "missing_user_id"),
        ("E3", "U1", "login", None, now, "missing_event_ts"),
        (None, "U1", "login", now, now, "missing_event_id"),
    ]
    source_dir = append_feed_file(tmp_path, "events", [row[:-1] for row in rejected])
    assert events.stream_ingest_events(spark, source_dir, str(tmp_path)).isEmpty()
    stored = spark.read.parquet(str(tmp_path / "rejected_events"))
    assert collect_sorted_rows(stored.drop("month", "batch_id")) == rejected


def test_a_reading_in_an_old_file_unites_outages_across_the_end_of_a_week(
    spark, tmp_path
):
    source_dir = append_feed_file(
        tmp_path,
        "telemetry",
        make_downtime_rows("2026-01-04 22:00", "2026-01-05 00:00"),
    )
    assert outages.stream_outages(spark, source_dir, str(tmp_path)).isEmpty()
    append_feed_file(tmp_path, "telemetry", make_downtime_rows("2026-01-04 23:00"))
    a_year_ago = time.time() - 365 * 86400
    os.utime(
        tmp_path / "raw_telemetry.parquet" / "part-1.parquet", (a_year_ago, a_year_ago)
    )
    assert collect_sorted_rows(
        outages.stream_outages(spark, source_dir, str(tmp_path))
    ) == [("A1", at("2026-01-04 22:00"), at("2026-01-05 01:00"), 3)]


def test_a_ticket_with_a_mistyped_year_waits_for_its_readings(spark, tmp_path):
    ticket = (
        "I1",
        "A1",
        at("2026-01-01"),
        at("9026-01-02"),
        1,
        None,
        None,
        at("2026-01-02"),
    )
    append_feed_file(tmp_path, "telemetry", [])
    source_dir = append_feed_file(tmp_path, "incidents", [ticket])
    assert outages.stream_incident_evidence(spark, source_dir, str(tmp_path)).isEmpty()
    append_feed_file(
        tmp_path, "telemetry", make_downtime_rows("2025-12-31 23:59", "2026-01-01")
    )
    evidence = outages.stream_incident_evidence(spark, source_dir, str(tmp_path))
    assert collect_sorted_rows(evidence) == [("I1", "A1", at("2026-01-01"))]


def test_with_an_interval_a_job_keeps_running_until_it_is_stopped(spark, tmp_path):
    readings = make_valid_feeds()["telemetry"]
    source_dir = append_feed_file(tmp_path, "telemetry", readings[::2])

    def wait_for_batch(number):
        deadline = time.monotonic() + 120
        while not (tmp_path / "outages" / "_batches" / str(number)).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        pace = Pace(interval="1 second")
        job = pool.submit(
            outages.stream_outages, spark, source_dir, str(tmp_path), pace
        )
        try:
            wait_for_batch(0)
            append_feed_file(tmp_path, "telemetry", readings[1::2])
            wait_for_batch(1)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(job.result(), source_dir, "stream_outages")
