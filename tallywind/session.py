"""Spark session creation and helpers for running jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A warehouse build compiles several hundred stages, and many of them recur.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, locally if ``local_cores`` is set or on spark-submit's master."""
    conf = SparkConf().setAppName("tallywind").setAll(list(SETTINGS.items()))
    if local_cores:
        conf.setMaster(f"local[{local_cores}]").setAll(
            list(_local_settings(local_cores).items())
        )
    conf.setAll(list((settings or {}).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Local files are cheap to open, so split even files of a few megabytes across cores.
        "spark.sql.files.openCostInBytes": "256k",
        "spark.driver.defaultJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
    }


def run_together(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to independent items concurrently and return the results in input order.

    This lets jobs on small tables use the cores that large ones leave idle. Exceptions propagate
    only after all items have finished.
    """
    items = list(items)
    initializers = [with_job_context(spark, lambda: None) for _ in items[:max_workers]]
    with ThreadPoolExecutor(
        max_workers, initializer=lambda: initializers.pop()()
    ) as pool:
        futures = [pool.submit(func, item) for item in items]
        return [future.result() for future in futures]


def with_job_context(
    spark: SparkSession, func: Callable[..., Result]
) -> Callable[..., Result]:
    """Wrap ``func`` so a single other thread inherits the caller's job group and scheduler pool."""
    return inheritable_thread_target(spark)(func)
