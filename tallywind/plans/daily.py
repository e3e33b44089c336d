"""The daily job: ingest the feeds into bronze tables, then rebuild and validate the warehouse."""

import logging
import posixpath
import time
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.defaults import AS_OF
from tallywind.operators.joins import union_all
from tallywind.plans.build import build_warehouse
from tallywind.plans.landing import land_feeds
from tallywind.sources.files import Files, unique_name
from tallywind.sources.scratch import scratch_folder
from tallywind.sources.tables import write_table

logger = logging.getLogger(__name__)

LANDED = "landed"
RECORD_SCHEMA = "task string, table_name string, status string, row_count bigint"
RETRY_DELAY_SECONDS = 120


def daily_full_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    retry_delay: float = RETRY_DELAY_SECONDS,
    arrival: bool = True,
) -> DataFrame:
    """Refresh ``bronze`` and then ``warehouse`` under ``output_dir``, and return the run log.

    Each task writes its log under ``runs/<as_of>`` on completion. If that day's latest run was
    interrupted, it is resumed and completed tasks are skipped; otherwise a new run starts.
    A failed task is retried once, after ``retry_delay`` seconds.
    If ``arrival`` is false, the feeds do not need a ``loaded_at`` column.
    """
    output_dir = output_dir or scratch_folder(spark)
    bronze_dir = posixpath.join(output_dir, "bronze")
    tasks = {
        "land": lambda: _land(spark, source_dir, bronze_dir, arrival),
        "build": lambda: _build(
            spark, bronze_dir, posixpath.join(output_dir, "warehouse"), as_of
        ),
    }
    fs = Files(spark, output_dir)
    run_dir = _resolve_run_folder(
        fs, posixpath.join(output_dir, "runs", as_of.isoformat())
    )
    log_paths = [posixpath.join(run_dir, name) for name in tasks]
    for task, log_path in zip(tasks.values(), log_paths, strict=True):
        if not fs.exists(log_path):
            _run_task(fs, task, log_path, retry_delay)
    return spark.read.schema(RECORD_SCHEMA).parquet(*log_paths)


def _land(
    spark: SparkSession, source_dir: str, bronze_dir: str, arrival: bool
) -> DataFrame:
    return union_all(
        df.agg(
            F.lit("land").alias("task"),
            F.lit(feed).alias("table_name"),
            F.lit(LANDED).alias("status"),
            F.count("*").alias("row_count"),
        )
        for feed, df in land_feeds(spark, source_dir, bronze_dir, arrival).items()
    )


def _build(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str, as_of: date
) -> DataFrame:
    status_df = build_warehouse(spark, bronze_dir, warehouse_dir, as_of)
    return status_df.selectExpr(
        "'build' AS task", "model AS table_name", "status", "row_count"
    )


def _resolve_run_folder(fs: Files, day_dir: str) -> str:
    run_ids = fs.names(day_dir)
    was_interrupted = run_ids and not fs.exists(
        posixpath.join(day_dir, run_ids[-1], "build")
    )
    return posixpath.join(day_dir, run_ids[-1] if was_interrupted else unique_name())


def _run_task(
    fs: Files, task: Callable[[], DataFrame], log_path: str, retry_delay: float
) -> None:
    for can_retry in (True, False):
        try:
            write_table(task(), log_path)
            return
        except Exception as error:
            fs.write_text(
                f"{log_path}-error-{unique_name()}.txt", f"{error!r}\n{error}\n"
            )
            if not can_retry:
                raise
            logger.warning(
                "task for %s failed; retrying in %s s: %s", log_path, retry_delay, error
            )
            time.sleep(retry_delay)
