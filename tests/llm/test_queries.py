"""CLI tests for reports that have a plain SQL equivalent."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tallywind import plain_sql
from tallywind.cli import main
from tallywind.llm import queries
from tests.support import assert_tables_equal


@pytest.mark.parametrize("name", ["exact_copy_groups", "benchmark_leaks"])
def test_report_matches_reference_sql(spark, sample_dir, tmp_path, name):
    assert (
        main([name, sample_dir, "--save", str(tmp_path / name)], spark, [queries]) == 0
    )
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
    expected = connection.sql(plain_sql.build_statement(name)).to_arrow_table()
    assert len(expected) > 0
    assert_tables_equal(pq.read_table(tmp_path / name), expected)


def test_help_lists_commands(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["--help"], modules=[queries])
    assert exc_info.value.code == 0
    assert "benchmark_leaks" in capsys.readouterr().out
