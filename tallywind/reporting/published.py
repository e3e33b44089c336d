"""Read-only metric, dashboard and SQL queries over a published warehouse."""

from collections.abc import Mapping, Sequence
from datetime import date
from inspect import getdoc
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallywind.defaults import AS_OF
from tallywind.reporting.adhoc import run_sql
from tallywind.reporting.dashboard import (
    DASHBOARD_MODELS,
    DEFAULT_DAYS_BACK,
    load_panels,
)
from tallywind.reporting.metrics import METRICS, query_metrics
from tallywind.sources.tables import create_small_df
from tallywind.warehouse.catalog import MODELS
from tallywind.warehouse.stored import read_warehouse


def list_models(spark: SparkSession) -> DataFrame:
    """List the warehouse models with their descriptions, inputs and data quality checks."""
    rows = [
        (
            name,
            getdoc(model.compute).splitlines()[0],
            model.inputs,
            list(map(str, model.checks)),
        )
        for name, model in MODELS.items()
    ]
    schema = (
        "model string, description string, inputs array<string>, checks array<string>"
    )
    return create_small_df(spark, rows, schema)


def list_metrics(spark: SparkSession) -> DataFrame:
    """List the defined metrics with their supported dimensions and descriptions."""
    rows = [
        (name, list(metric.slices), metric.description)
        for name, metric in METRICS.items()
    ]
    return create_small_df(
        spark, rows, "metric string, slices array<string>, description string"
    )


def show_metrics(
    spark: SparkSession,
    warehouse_dir: str,
    metrics: Sequence[str] = tuple(METRICS),
    grain: str = "day",
    by: Sequence[str] = (),
) -> DataFrame:
    """Query metrics from a published warehouse at one grain, optionally grouped by dimensions."""
    fact_names = {METRICS[name].fact for name in metrics if name in METRICS}
    tables = read_warehouse(spark, warehouse_dir, fact_names) if fact_names else {}
    return query_metrics(tables, metrics, grain, by).orderBy("metric_time")


def show_dashboard(
    spark: SparkSession,
    warehouse_dir: str,
    as_of: date = AS_OF,
    days_back: int = DEFAULT_DAYS_BACK,
    region: str | None = None,
) -> DataFrame:
    """Load all dashboard panels from a published warehouse."""
    tables = read_warehouse(spark, warehouse_dir, DASHBOARD_MODELS)
    return load_panels(tables, as_of, days_back, region).orderBy(
        "panel", "region", "date_day"
    )


def sql(
    spark: SparkSession,
    warehouse_dir: str,
    text: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL over the models of a published warehouse, with values bound to ``:name`` markers."""
    return run_sql(spark, read_warehouse(spark, warehouse_dir), text, parameters)
