"""Tests for reading feeds with varying schemas and for safely overwriting tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallywind.sources.feeds import SchemaError, read_feed
from tallywind.sources.files import Files
from tallywind.sources.scratch import materialize, shared_folder
from tallywind.sources.tables import restore, write_table
from tallywind.warehouse.queries import stg_events
from tests.feeds import arrow_table, at, make_valid_feeds
from tests.support import stopped_at, collect_sorted_rows


def write_assets(source_dir, installed_at, **columns):
    defaults = {
        "asset_id": ["A1"],
        "asset_type": ["x"],
        "region": ["y"],
        "capacity_kw": [1],
    }
    table = pa.table({**defaults, "installed_at": installed_at, **columns})
    pq.write_table(table, source_dir / "assets.parquet")
    return str(source_dir)


@pytest.mark.parametrize(
    ("value", "kind", "expected"),
    [
        (1_741_487_400_123_456_789, pa.timestamp("ns"), "2025-03-09 02:30:00.123456"),
        (-1, pa.timestamp("ns"), "1969-12-31 23:59:59.999999"),
        (
            1_741_487_400_123_456,
            pa.timestamp("us", "UTC"),
            "2025-03-09 02:30:00.123456",
        ),
        (1_741_487_400_123, pa.timestamp("ms"), "2025-03-09 02:30:00.123"),
        (20_156, pa.date32(), "2025-03-09"),
    ],
)
def test_read_feed_normalizes_temporal_types(
    strict_spark, tmp_path, value, kind, expected
):
    assets = read_feed(
        strict_spark, write_assets(tmp_path, pa.array([value], kind)), "assets"
    )
    assert dict(assets.dtypes)["installed_at"] == "timestamp_ntz"
    assert collect_sorted_rows(assets.select("installed_at")) == [(at(expected),)]


def test_read_feed_supports_mixed_timestamp_precision(spark, tmp_path):
    feed_dir = tmp_path / "with space" / "raw_users"
    feed_dir.mkdir(parents=True)
    users = arrow_table("users", make_valid_feeds()["users"])
    users_ns = users.set_column(
        1, "created_at", users["created_at"].cast(pa.timestamp("ns"))
    )
    for i, table in enumerate([users_ns, users, users, users_ns]):
        pq.write_table(table, feed_dir / f"part-{i}.parquet")
    assert collect_sorted_rows(
        read_feed(spark, str(feed_dir.parent), "users")
    ) == sorted(collect_sorted_rows(users) * 4)


def test_read_feed_casts_types_and_drops_extra_columns(spark, tmp_path):
    day = at("2025-01-01")
    source_dir = write_assets(
        tmp_path, [day], asset_id=[7], capacity_kw=[11.6], note=["z"]
    )
    assert collect_sorted_rows(read_feed(spark, source_dir, "assets")) == [
        ("7", "x", "y", day, 12)
    ]


def test_models_build_from_extracts_without_loaded_at(spark, tmp_path):
    events = arrow_table("events", make_valid_feeds()["events"]).drop_columns(
        "loaded_at"
    )
    pq.write_table(events, tmp_path / "events.parquet")
    assert stg_events(spark, str(tmp_path)).count() == 3
    with pytest.raises(SchemaError, match="loaded_at"):
        read_feed(spark, str(tmp_path), "events")


def test_missing_feed_error_includes_feed_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no users table"):
        read_feed(spark, str(tmp_path), "users")


def test_write_table_overwrites_and_keeps_previous_version(spark, tmp_path):
    path = str(tmp_path / "numbers")
    original_df = write_table(spark.range(3), path)
    updated_df = write_table(
        original_df.selectExpr("id % 2 AS odd", "id"), path, partition_by=["odd"]
    )
    assert collect_sorted_rows(updated_df) == [(0, 0), (0, 2), (1, 1)]
    assert (tmp_path / "numbers" / "odd=1").is_dir()
    (backup_dir,) = (tmp_path / "_replaced" / "numbers").iterdir()
    assert collect_sorted_rows(pq.read_table(backup_dir)) == [(0,), (1,), (2,)]


def test_failed_write_preserves_table_and_removes_staging_files(spark, tmp_path):
    path = str(tmp_path / "numbers")
    write_table(spark.range(2), path)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_table(
            spark.range(9, numPartitions=1).selectExpr("id div (id - 8) AS id"), path
        )
    assert collect_sorted_rows(pq.read_table(path)) == [(0,), (1,)]
    assert not list((tmp_path / "_drafts").iterdir())


def test_restore_recovers_table_after_crash_between_renames(spark, tmp_path):
    path = str(tmp_path / "numbers")
    write_table(spark.range(1), path)
    write_table(spark.range(2), path)
    with stopped_at(
        Files, "_rename", when=lambda _, source, target: str(target) == path
    ):
        write_table(spark.range(3), path)
    restore(spark, path)
    assert collect_sorted_rows(pq.read_table(path)) == [(0,), (1,)]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(shared_folder(spark).removeprefix("file:")).resolve()
    for file in materialize(spark.range(3)).inputFiles():
        assert Path(file.removeprefix("file:")).resolve().is_relative_to(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert shared_folder(configured_spark) == "/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
