"""Test CLI options and the exit codes that schedulers rely on."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tallywind.cli import discover_commands, main
from tallywind.warehouse.catalog import MODELS
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    get_data_file_mtimes,
    collect_sorted_rows,
)


@pytest.fixture
def result_of(spark, tmp_path):
    def run_command(*args):
        assert main([*args, "--save", str(tmp_path / "result")], spark) == 0
        return pq.read_table(tmp_path / "result")

    return run_command


def test_every_command_has_help(capsys):
    for args in [[], *([name] for name in discover_commands())]:
        with pytest.raises(SystemExit) as exc_info:
            main([*args, "--help"])
        assert exc_info.value.code == 0
        assert "usage: tallywind" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["quality_report", "check_range"])
def test_quality_violations_return_nonzero_exit_code(
    spark, clean_dir, odd_dir, command
):
    assert main([command, clean_dir], spark) == 0
    assert main([command, odd_dir], spark) == 1


@pytest.mark.parametrize("command", ["build_warehouse", "daily_full_run"])
def test_unbuilt_models_return_nonzero_exit_code(
    spark, clean_dir, odd_dir, tmp_path, command
):
    assert main([command, clean_dir, str(tmp_path)], spark) == 0
    assert main([command, odd_dir, str(tmp_path)], spark) == 1


def test_unknown_metric_exits_with_error_message(spark, warehouse_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["show_metrics", warehouse_dir, "--metrics", "arr"], spark)
    assert exc_info.value.code == 2
    assert "unknown metric 'arr'" in capsys.readouterr().err


def test_lists_models_and_metrics(result_of):
    assert set(result_of("list_models")["model"].to_pylist()) == set(MODELS)
    metric_names = result_of("list_metrics")["metric"].to_pylist()
    assert sorted(metric_names) == ["dau", "mrr_gbp", "uptime_pct"]


def test_show_metrics_queries_warehouse(result_of, warehouse_dir):
    options = ["--metrics", "uptime_pct", "--grain", "year", "--by", "asset"]
    uptime = pytest.approx((16 / 24 + 4 / 6) / 2)
    assert collect_sorted_rows(result_of("show_metrics", warehouse_dir, *options)) == [
        (date(2026, 1, 1), "A1", uptime),
        (date(2026, 1, 1), "A2", uptime),
    ]


def test_dashboard_does_not_modify_warehouse(result_of, clean_dir, warehouse_dir):
    mtimes_before = get_data_file_mtimes(warehouse_dir)
    panels = result_of("show_dashboard", warehouse_dir, "--as-of", "2026-02-01")
    assert_tables_equal(panels, run_reference_sql(clean_dir, "refresh_dashboard"))
    assert get_data_file_mtimes(warehouse_dir) == mtimes_before


def test_dashboard_filters_by_date_range_and_region(result_of, warehouse_dir):
    options = ["--as-of", "2026-01-20", "--days-back", "7", "--region", "north_sea"]
    points = collect_sorted_rows(result_of("show_dashboard", warehouse_dir, *options))
    assert [day for panel, _, day, _ in points if panel == "dau"] == [date(2026, 1, 13)]
    assert {region for panel, region, _, _ in points if panel == "uptime"} == {
        "north_sea"
    }


def test_sql_can_query_every_model(result_of, warehouse_dir):
    query = " UNION ".join(f"SELECT '{name}' AS model FROM {name}" for name in MODELS)
    assert set(result_of("sql", warehouse_dir, query)["model"].to_pylist()) == set(
        MODELS
    )


def test_sql_parameter_binding_prevents_injection(result_of, warehouse_dir):
    query = (
        "SELECT asset_id FROM dim_asset WHERE region = :region AND capacity_kw > :kw"
    )
    command = ["sql", warehouse_dir, query, "--parameters", "kw=5"]
    assert collect_sorted_rows(result_of(*command, "region=atlantic")) == [("A2",)]
    # Simulate a SQL injection attempt.
    assert collect_sorted_rows(result_of(*command, "region=x' OR '1' = '1")) == []


@pytest.mark.parametrize(
    "text",
    [
        "INSERT INTO dim_user SELECT * FROM dim_user",
        "WITH copy AS (SELECT * FROM dim_user) INSERT INTO dim_user SELECT * FROM copy",
        "FROM dim_user INSERT INTO dim_user SELECT *",
        "SELECT 1; DROP VIEW dim_user",
        "EXECUTE IMMEDIATE 'INSERT INTO dim_user SELECT * FROM dim_user'",
    ],
)
def test_sql_cannot_modify_warehouse(spark, warehouse_dir, capsys, text):
    mtimes_before = get_data_file_mtimes(warehouse_dir)
    with pytest.raises(SystemExit):
        main(["sql", warehouse_dir, text], spark)
    assert "only a single query" in capsys.readouterr().err
    assert get_data_file_mtimes(warehouse_dir) == mtimes_before


def test_streaming_command_accepts_max_files_option(result_of, clean_dir, tmp_path):
    outages = result_of("stream_outages", clean_dir, str(tmp_path), "--max-files", "1")
    assert_tables_equal(outages, run_reference_sql(clean_dir, "stream_outages"))
