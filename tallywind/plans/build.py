"""Build and validate the warehouse, or report its data quality checks without publishing."""

import posixpath
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from tallywind.defaults import AS_OF
from tallywind.quality.audit import Audit, audit
from tallywind.session import Result, with_job_context
from tallywind.sources.scratch import materialize, scratch_folder
from tallywind.sources.tables import (
    draft_of,
    publish,
    restore,
    create_small_df,
    write_tables,
)
from tallywind.warehouse.catalog import (
    MODELS,
    SHARED_FACTS,
    Model,
    Models,
    open_verified_models,
)
from tallywind.warehouse.facts import fct_asset_uptime_hourly
from tallywind.warehouse.stored import read_model, replace_model, write_model

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"

STATUS_SCHEMA = "model string, status string, row_count bigint, failed_checks bigint"
CHECKS_SCHEMA = "model string, check_name string, column_name string, failures bigint, passed boolean"


def for_each_model(
    spark: SparkSession,
    work: Callable[[Model, Sequence[Result]], Result],
    waits_for: Callable[[Model], Iterable[str]] = attrgetter("parents"),
) -> dict[str, Result]:
    """Call ``work(model, upstream_results)`` per model, running independent branches concurrently.

    ``waits_for`` names the upstream models whose results are passed in. They must precede the
    model in the catalog, and default to its parents.
    """
    futures: dict[str, Future] = {}

    def run_after_dependencies(model: Model) -> Result:
        return work(model, [futures[name].result() for name in waits_for(model)])

    with ThreadPoolExecutor(len(MODELS)) as pool:
        for name, model in MODELS.items():
            futures[name] = pool.submit(
                with_job_context(spark, run_after_dependencies), model
            )
        return {name: future.result() for name, future in futures.items()}


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild every model, publish those that pass their checks, and return the status of each.

    A model that fails a check is not published, and its downstream models are skipped; their
    existing tables are left unchanged. Independent branches are still built. The results are
    written to the warehouse tables ``build_status`` and ``check_results``.
    """
    warehouse_dir = warehouse_dir or scratch_folder(spark)
    models = open_verified_models(spark, source_dir, as_of)

    def build_model(
        model: Model, upstream_audits: Sequence[Audit | None]
    ) -> Audit | None:
        restore(spark, posixpath.join(warehouse_dir, model.name))
        if any(_status(result) != BUILT for result in upstream_audits):
            return None
        if model.row_wise:
            return _check_then_write(model, models, warehouse_dir, *upstream_audits)
        return write_then_check(model, models, warehouse_dir)

    audits = for_each_model(spark, build_model)
    audit_tables = {
        "build_status": _status_table(spark, audits),
        "check_results": _checks_table(spark, audits),
    }
    return write_tables(spark, audit_tables, warehouse_dir)["build_status"]


def quality_report(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the failure count of every check on every model, without stopping on failure.

    A row-wise model maps one-to-one to its parent staging model, so both are checked in a single
    scan. The daily facts require a second scan of events and telemetry.
    """
    models = open_verified_models(spark, source_dir, as_of)
    row_wise_children = {
        m.parents[0]: m for m in MODELS.values() if m.row_wise and m.parents
    }

    def audit_model(model: Model, upstream_audits: Sequence[Audit]) -> Audit:
        if model in row_wise_children.values():
            return upstream_audits[0]
        df = models[model.name]
        paired_model = row_wise_children.get(model.name, model)
        if paired_model.compute is fct_asset_uptime_hourly:
            df = fct_asset_uptime_hourly(df, keep=["status"])
        if model.name in SHARED_FACTS:
            models.use(model.name, df := materialize(df))
        return audit(df, [*model.checks, *paired_model.checks], models)

    def get_dependencies(model: Model) -> list[str]:
        return [
            name for name in model.parents if model.row_wise or name in SHARED_FACTS
        ]

    audits = for_each_model(spark, audit_model, get_dependencies)
    return _checks_table(
        spark, {name: audits[name].of(MODELS[name].checks) for name in MODELS}
    )


def write_then_check(model: Model, models: Models, warehouse_dir: str) -> Audit:
    """Write, audit and publish a model, computing it once and publishing only if checks pass."""
    df = models.define(model.name)
    path = posixpath.join(warehouse_dir, model.name)
    with draft_of(df.sparkSession, path) as draft_path:
        write_model(model.name, df, draft_path)
        result = audit(read_model(df, draft_path), model.checks, models)
        if not result.failed_checks:
            publish(df.sparkSession, draft_path, path)
            models.use(model.name, read_model(df, path))
    return result


def _check_then_write(
    model: Model, models: Models, warehouse_dir: str, parent: Audit | None = None
) -> Audit:
    """Audit a row-wise model before writing it, as a scan is far cheaper than a wasted write.

    Checks that already passed on the same rows in the ``parent`` audit are not rerun.
    """
    df = models.define(model.name)
    parent_results = parent.failures if parent else {}
    pending_checks = [check for check in model.checks if check not in parent_results]
    model_audit = (
        audit(df, pending_checks, models) if pending_checks or not parent else parent
    )
    result = Audit(
        model_audit.row_count, {**parent_results, **model_audit.failures}
    ).of(model.checks)
    if not result.failed_checks:
        published_df = replace_model(
            model.name, df, warehouse_dir, dealt_by_day=bool(parent)
        )
        models.use(model.name, published_df)
    return result


def _status(result: Audit | None) -> str:
    if result is None:
        return SKIPPED
    return FAILED if result.failed_checks else BUILT


def _status_table(spark: SparkSession, audits: Mapping[str, Audit | None]) -> DataFrame:
    rows = [
        (
            name,
            _status(result),
            result and result.row_count,
            result and result.failed_checks,
        )
        for name, result in audits.items()
    ]
    return create_small_df(spark, rows, STATUS_SCHEMA).coalesce(1)


def _checks_table(spark: SparkSession, audits: Mapping[str, Audit | None]) -> DataFrame:
    rows = [
        (name, check.name, check.column, failures, failures == 0)
        for name, result in audits.items()
        if result
        for check, failures in result.failures.items()
    ]
    return create_small_df(spark, rows, CHECKS_SCHEMA).coalesce(1)
