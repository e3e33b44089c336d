"""Trace failed checks on warehouse models to the records that cause them."""

import posixpath
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.defaults import AS_OF
from tallywind.operators.joins import union_all
from tallywind.quality.failures import failures
from tallywind.session import run_together
from tallywind.sources.scratch import scratch_folder
from tallywind.sources.tables import write_table
from tallywind.warehouse.catalog import MODELS, Model, open_verified_models

# Columns that identify a row, in order of preference.
ID_COLUMNS = (
    "event_id",
    "incident_id",
    "subscription_id",
    "user_id",
    "asset_id",
    "region",
)
TIME_COLUMNS = (
    "event_ts",
    "ts",
    "start_ts",
    "start_date",
    "created_at",
    "installed_at",
    "date_day",
    "cohort_month",
    "month_start",
)
VALUE_LEVEL_CHECKS = ("unique", "accepted_values")


def failed_check_rows(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """List every failure that ``quality_report`` counts, with the failing row or value.

    Failures are written to ``failures_<model>`` with all of the model's columns. Each run
    overwrites these tables, so no stale failures remain once a check passes again.
    """
    output_dir = output_dir or scratch_folder(spark)
    models = open_verified_models(spark, source_dir, as_of)
    models.store_shared_facts(spark)

    def write_failures(model: Model) -> DataFrame:
        path = posixpath.join(output_dir, f"failures_{model.name}")
        failures_df = failures(models[model.name], model.checks, models)
        return _format_failures(model, write_table(failures_df, path))

    return union_all(
        run_together(spark, write_failures, [m for m in MODELS.values() if m.checks])
    )


def failures_of_check(
    spark: SparkSession,
    source_dir: str,
    model: str = "fct_asset_uptime_hourly",
    check: str = "unique_grain",
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the failures of one check on one model, using the names shown by ``list_models``."""
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; choose from {', '.join(MODELS)}")
    checks = {str(c): c for c in MODELS[model].checks}
    if check not in checks:
        raise ValueError(
            f"unknown check {check!r}; {model} has {', '.join(checks) or 'none'}"
        )
    models = open_verified_models(spark, source_dir, as_of)
    return failures(models[model], [checks[check]], models)


def _format_failures(model: Model, failures_df: DataFrame) -> DataFrame:
    is_value_check = F.col("check_name").isin(*VALUE_LEVEL_CHECKS)

    def get_row_identifier(candidates: tuple[str, ...], dtype: str) -> Column:
        column = next(
            (F.col(name) for name in candidates if name in failures_df.columns),
            F.lit(None),
        )
        return F.when(~is_value_check, column.cast(dtype))

    bad_values = [
        F.when(
            is_value_check & (F.col("column_name") == check.column),
            F.col(check.column).cast("string"),
        )
        for check in model.checks
        if check.name in VALUE_LEVEL_CHECKS
    ]
    return failures_df.select(
        F.lit(model.name).alias("model"),
        "check_name",
        "column_name",
        get_row_identifier(ID_COLUMNS, "string").alias("row_id"),
        get_row_identifier(TIME_COLUMNS, "timestamp_ntz").alias("row_ts"),
        F.coalesce(*bad_values, F.lit(None).cast("string")).alias("bad_value"),
        "n",
    )
