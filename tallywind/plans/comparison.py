"""Audit a refresh by finding the rows it added, removed or changed in each model."""

import posixpath
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.defaults import AS_OF, PREVIOUS_RUN
from tallywind.functions.times import timestamp_literal
from tallywind.operators.differences import (
    ADDED,
    CHANGED,
    REMOVED,
    SliceDiff,
    compare_slices,
    propagate_diff,
    diff_rows,
    has_same_plan_and_files,
)
from tallywind.session import run_together
from tallywind.sources.feeds import ARRIVAL_COLUMN, read_verified
from tallywind.sources.scratch import materialize, scratch_folder
from tallywind.sources.tables import DAY, create_small_df, write_table
from tallywind.warehouse.catalog import (
    MODELS,
    SHARED_FACTS,
    Models,
    open_verified_models,
)
from tallywind.warehouse.stored import MODEL_TIME_COLUMNS, read_warehouse

# Primary key of each model. Models not listed here may contain duplicate rows.
KEYS = {
    "stg_users": ["user_id"],
    "stg_subscriptions": ["subscription_id"],
    "stg_assets": ["asset_id"],
    "dim_user": ["user_id"],
    "dim_asset": ["asset_id"],
    "dim_time_spine": ["date_day"],
    "fct_usage_daily": ["user_id", "date_day"],
    "fct_mrr_daily": ["date_day"],
    "fct_asset_uptime_daily": ["asset_id", "date_day"],
    "mart_uptime_region_daily": ["date_day", "region", "asset_type"],
    "mart_worst_assets_daily": ["date_day", "asset_id"],
    "mart_mttr_region_daily": ["date_day", "region", "asset_type"],
    "mart_retention_cohorts": ["cohort_month"],
    "mart_revenue_summary_monthly": ["month_start"],
}
# Facts in which each day depends only on that day's rows in a single staging model.
DAILY_FACT_SOURCES = {
    "fct_usage_daily": "stg_events",
    "fct_asset_uptime_daily": "stg_telemetry",
}
# Large models that have one row for each row of their parent.
ONE_TO_ONE_MODELS = ["fct_asset_uptime_hourly"]
SUMMARY_SCHEMA = """
    model string, rows_before bigint, rows_after bigint,
    added_rows bigint, removed_rows bigint, changed_rows bigint
"""


def compare_warehouses(
    spark: SparkSession, before_dir: str, after_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each model's row differences between two stored warehouses, modifying neither.

    Differing rows are written to ``changes_<model>`` with their old and new values. A model
    missing from one warehouse is treated as empty there.
    """
    before = read_warehouse(spark, before_dir)
    after = read_warehouse(spark, after_dir)
    empty_models = {name: df.limit(0) for name, df in (before | after).items()}
    return _compare(spark, empty_models | before, empty_models | after, output_dir)


def compare_builds(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    previous_run: datetime = PREVIOUS_RUN,
    as_of: date = AS_OF,
) -> DataFrame:
    """Report how rows loaded after ``previous_run`` change each model, ignoring quality checks.

    The summary and change tables match those of ``compare_warehouses``, but neither version has to
    be built first.
    """

    def read_previous_snapshot(feed: str) -> DataFrame:
        df = read_verified(spark, source_dir, feed)
        was_loaded = F.col(ARRIVAL_COLUMN) <= timestamp_literal(previous_run)
        return df.filter(was_loaded) if ARRIVAL_COLUMN in df.columns else df

    versions = Models(read_previous_snapshot, as_of), open_verified_models(
        spark, source_dir, as_of
    )
    slice_diffs = _materialize_shared_models(spark, *versions)
    return _compare(
        spark, *versions, output_dir, slice_diffs, derived=ONE_TO_ONE_MODELS
    )


def _materialize_shared_models(
    spark: SparkSession, before: Models, after: Models
) -> dict[str, SliceDiff]:
    """Materialize the models that the comparison reuses and return any slice diffs computed.

    ``after`` reuses the daily facts of ``before``, recomputing only the days on which the
    staging rows differ.
    """
    unchanged_facts = [
        name
        for name in SHARED_FACTS
        if has_same_plan_and_files(before[name], after[name])
    ]
    before.store_shared_facts(spark)
    slice_diffs = {}

    def build_updated_fact(name: str) -> DataFrame:
        if name in unchanged_facts:
            return before[name]
        if name not in DAILY_FACT_SOURCES:
            return materialize(after[name])
        source = DAILY_FACT_SOURCES[name]
        slice_diffs[source] = compare_slices(
            before[source], after[source], (), MODEL_TIME_COLUMNS[source]
        )
        is_changed_day = slice_diffs[source].on_changed_day(DAY)
        return (
            before[name]
            .filter(~is_changed_day)
            .unionByName(materialize(after[name].filter(is_changed_day)))
        )

    def materialize_previous(name: str) -> None:
        # The previous version is read twice (count and diff), unless the model is unchanged.
        if not has_same_plan_and_files(before[name], after[name]):
            before.use(name, materialize(before[name]))

    run_together(
        spark, lambda name: after.use(name, build_updated_fact(name)), SHARED_FACTS
    )
    aggregates = [name for name, model in MODELS.items() if not model.row_wise]
    run_together(
        spark,
        materialize_previous,
        [name for name in aggregates if name not in SHARED_FACTS],
    )
    return slice_diffs


def _compare(
    spark: SparkSession,
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    output_dir: str | None,
    known_slices: Mapping[str, SliceDiff] | None = None,
    derived: Sequence[str] = (),
) -> DataFrame:
    """Write and count each model's changes, propagating parent diffs to ``derived`` models."""
    output_dir, known_slices = output_dir or scratch_folder(spark), known_slices or {}
    summary = {}

    def record_changes(name: str, diff_df: DataFrame, rows_before: int) -> None:
        changes_df = write_table(diff_df, posixpath.join(output_dir, f"changes_{name}"))
        is_unchanged = has_same_plan_and_files(before[name], after[name])
        counts = (
            {}
            if is_unchanged
            else dict(changes_df.groupBy("change").sum("copies").collect())
        )
        added, removed, changed = (
            counts.get(change, 0) for change in (ADDED, REMOVED, CHANGED)
        )
        summary[name] = (
            name,
            rows_before,
            rows_before + added - removed,
            added,
            removed,
            changed,
        )
        for child in (
            MODELS[child_name]
            for child_name in derived
            if MODELS[child_name].parents == [name]
        ):
            record_changes(
                child.name, propagate_diff(changes_df, child.compute), rows_before
            )

    def compare_model(name: str) -> None:
        old_df = before[name]
        new_df = after[name]
        key = KEYS.get(name, ())
        if name in MODEL_TIME_COLUMNS:
            slice_diff = known_slices.get(name) or compare_slices(
                old_df, new_df, key, MODEL_TIME_COLUMNS[name]
            )
            record_changes(
                name,
                diff_rows(old_df, new_df, key, MODEL_TIME_COLUMNS[name], slice_diff),
                slice_diff.rows_before,
            )
        else:
            record_changes(name, diff_rows(old_df, new_df, key), old_df.count())

    model_names = [name for name in MODELS if name in set(before)]
    run_together(
        spark, compare_model, [name for name in model_names if name not in derived]
    )
    return create_small_df(
        spark, [summary[name] for name in model_names], SUMMARY_SCHEMA
    )
