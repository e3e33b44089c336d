"""Mean time to recovery (MTTR) for a fleet without incident tickets."""

from pyspark.sql import DataFrame, SparkSession

from tallywind.fleet.queries import derive_incidents
from tallywind.plans.build import write_then_check
from tallywind.sources.scratch import scratch_folder
from tallywind.warehouse.catalog import MODELS, open_verified_models

MART = MODELS["mart_mttr_region_daily"]


def mttr_from_telemetry(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_hours: int = 1,
) -> DataFrame:
    """Publish recovery times and incident rates using only telemetry and the asset register.

    Outages of at least ``min_hours`` are written to ``derived_incidents``, and the mart
    ``mart_mttr_region_daily`` is built from that table and returned. If it fails a check, the
    previous mart is left in place and a ``ValueError`` is raised.
    """
    output_dir = output_dir or scratch_folder(spark)
    models = open_verified_models(spark, source_dir)
    models.use(
        "fct_incidents", derive_incidents(spark, source_dir, output_dir, min_hours)
    )
    result = write_then_check(MART, models, output_dir)
    if result.failed_checks:
        failed_names = ", ".join(
            str(check) for check, count in result.failures.items() if count
        )
        raise ValueError(f"{MART.name} was not published, as it fails {failed_names}")
    return models[MART.name]
