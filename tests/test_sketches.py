"""Tests that sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pytest

from tallywind import plain_sql
from tallywind.fleet.queries import approx_wind_quantiles
from tallywind.product.queries import approx_active_users, approx_heavy_users
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory):
    """Write events for users far beyond sketch capacity, some just above or below the heavy-hitter threshold."""
    source_dir = tmp_path_factory.mktemp("crowd")
    spark.range(400_000, numPartitions=6).selectExpr(
        "string(id) AS event_id",
        """CASE
            WHEN id % 2000 < 600 THEN 'integration'
            WHEN id % 2000 < 800 THEN concat('heavy', id % 2000 div 10)
            WHEN id % 2000 < 940 THEN concat('light', (id % 2000 - 800) div 7)
            ELSE string(id)
        END AS user_id""",
        "'login' AS event_type",
        "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(int(id % 9)) AS event_ts",
    ).write.parquet(str(source_dir / "raw_events.parquet"))
    return str(source_dir)


def run_exact_query(source_dir, table, sql):
    return (
        connect_duckdb(source_dir)
        .sql(f"WITH rows AS ({plain_sql.build_statement(table)}) {sql}")
        .fetchall()
    )


@pytest.mark.parametrize("feeds", ["sample_dir", "odd_dir", "crowd_dir", "empty_dir"])
def test_approx_active_users_are_within_five_percent(request, spark, feeds, tmp_path):
    source_dir = request.getfixturevalue(feeds)
    expected = run_exact_query(
        source_dir,
        "attributable_events",
        """SELECT grain, date_trunc(grain, day)::DATE, count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM rows)
        GROUP BY ALL ORDER BY ALL""",
    )
    estimates = sorted(
        collect_sorted_rows(approx_active_users(spark, source_dir, str(tmp_path)))
    )
    assert estimates == [
        (*key, pytest.approx(user_count, rel=0.05, abs=2))
        for *key, user_count in expected
    ]
    sketches_df = spark.read.parquet(str(tmp_path / "daily_user_sketches"))
    assert sketches_df.filter("length(sketch) > 17000").isEmpty()


@pytest.mark.parametrize("feeds", ["sample_dir", "odd_dir", "crowd_dir", "empty_dir"])
def test_approx_heavy_users_includes_all_heavy_hitters_and_excludes_light_users(
    request, spark, feeds
):
    source_dir = request.getfixturevalue(feeds)
    expected = run_exact_query(
        source_dir,
        "attributable_events",
        """SELECT date_trunc('month', day)::DATE AS month, user_id, count(*) AS n,
            sum(n) OVER (PARTITION BY month) AS total
        FROM rows GROUP BY month, user_id QUALIFY n * 250 >= total""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_heavy_users(spark, source_dir))
    }
    assert actual.keys() <= {row[:2] for row in expected}
    for month, user, count, total in expected:
        if count * 200 >= total or (month, user) in actual:
            assert actual[month, user] == (
                pytest.approx(count, abs=total / 1000),
                total,
            )


@pytest.mark.parametrize("feeds", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_wind_quantiles_rank_error_is_within_half_a_percent(
    request, spark, feeds
):
    source_dir = request.getfixturevalue(feeds)
    expected = run_exact_query(
        source_dir,
        "regional_wind",
        "SELECT region, date_trunc('week', ts)::DATE, list(wind_speed_ms) FROM rows GROUP BY ALL",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_wind_quantiles(spark, source_dir))
    }
    assert actual.keys() == {row[:2] for row in expected}
    for region, week, speeds in expected:
        reading_count, *estimates = actual[region, week]
        assert reading_count == len(speeds)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            assert np.mean(np.array(speeds) < estimate) <= quantile + 0.005
            assert np.mean(np.array(speeds) <= estimate) >= quantile - 0.005
