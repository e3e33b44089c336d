"""Helpers for building small DataFrames and comparing results."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from numpy.testing import assert_allclose

from tallywind import plain_sql
from tallywind.sources.feeds import SCHEMAS, WAREHOUSE_FEEDS, ddl
from tallywind.sources.tables import DAY, create_small_df
from tallywind.warehouse.staging import standardise
from tallywind.warehouse.stored import MODEL_TIME_COLUMNS, read_warehouse


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def create_staged_df(spark, feed, rows):
    """Create a DataFrame from raw feed rows, applying staging case normalization and casts."""
    return standardise(create_small_df(spark, rows, ddl(feed)), feed)


def collect_sorted_rows(data):
    """Return the rows of a DataFrame or Arrow table in a deterministic order."""
    table = data.toArrow() if hasattr(data, "toArrow") else data
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=_row_sort_key)


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows.

    Row order is ignored and floating-point values are compared with a tolerance.
    """
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual_col == expected_col, name


def connect_duckdb(source_dir):
    """Open a DuckDB connection with a view for each raw table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        feed = path.stem.removeprefix("raw_")
        name = f"raw_{feed}" if feed in WAREHOUSE_FEEDS else feed
        if feed in SCHEMAS and path.stem.endswith(name):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def run_reference_sql(source_dir, name):
    """Run the named reference query on the feeds in ``source_dir`` and return an Arrow table."""
    return (
        connect_duckdb(source_dir).sql(plain_sql.build_statement(name)).to_arrow_table()
    )


def assert_matches_sql(df, source_dir, name):
    assert_tables_equal(df.toArrow(), run_reference_sql(source_dir, name))


def get_data_file_mtimes(directory):
    """Map the relative path of each Parquet file visible to readers to its modification time."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
        if not any(
            part.startswith(("_", ".")) for part in path.relative_to(directory).parts
        )
    }


def read_published_model(spark, warehouse_dir, name):
    """Read a published model as an Arrow table, dropping any partition-only date column."""
    df = read_warehouse(spark, str(warehouse_dir), [name])[name]
    return (df if MODEL_TIME_COLUMNS.get(name, DAY) == DAY else df.drop(DAY)).toArrow()


def capture_executed_plans(spark, action):
    """Run ``action`` and return the final physical plan of each query that Spark executes."""
    store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    label = uuid4().hex
    spark.sparkContext.setJobDescription(label)
    try:
        action()
    finally:
        spark.sparkContext.setJobDescription(None)
    listener_bus.waitUntilEmpty()
    recent_executions = store.executionsList(max(store.executionsCount() - 200, 0), 200)
    executions = (recent_executions.apply(i) for i in range(recent_executions.size()))
    return [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == label
    ]


def capture_stage_metrics(spark, action):
    """Run ``action`` and return the metrics of each stage that Spark executes."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in {s for job in jobs for s in job.stageIds}
    ]


def find_executed_nodes(plans, node_type):
    """Yield the details of each executed ``node_type`` node, skipping nodes replaced by AQE."""
    for plan in plans:
        tree, *details = re.split(r"\n\n+(?=\(\d+\) )", plan)
        node_ids = set(
            re.findall(
                rf"- (?:\* )?{node_type} +(\(\d+\))", tree.split("== Initial Plan")[0]
            )
        )
        yield from (detail for detail in details if detail.split()[0] in node_ids)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def started(jobs):
    """Submit a mapping of slow jobs to a small thread pool and yield their futures by key."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {key: pool.submit(job) for key, job in jobs.items()}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def stopped_at(owner, name, when=lambda *args, **kwargs: True, after=False):
    """Inject a failure into calls to ``owner.name`` matching ``when`` and expect the block to fail.

    The failure is raised before the original call, or after it if ``after`` is true.
    """
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedJobFailure("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def _row_sort_key(row):
    exact_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    float_keys = [
        math.inf if v != v else round(v, 6) for v in row if isinstance(v, float)
    ]
    return exact_keys, float_keys


def _sort_table(table):
    exact_keys = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_keys = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(i): column for i, column in enumerate(exact_keys + float_keys)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
