"""Read and write warehouse models, each stored as a Parquet table named after the model."""

import posixpath
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallywind.session import run_together
from tallywind.sources.files import Files
from tallywind.sources.tables import (
    DAY,
    repartition_for_write,
    draft_of,
    publish,
    read_table,
    with_day,
    write_files,
)
from tallywind.warehouse.catalog import MODELS

# Time column of each model that grows with both time and the number of users or assets.
# These models are partitioned by ``date_day``, which is appended as the last column if missing.
MODEL_TIME_COLUMNS = {
    "stg_events": "event_ts",
    "stg_telemetry": "ts",
    "fct_asset_uptime_hourly": "ts",
    "fct_usage_daily": DAY,
    "fct_asset_uptime_daily": DAY,
}


def write_model(
    name: str, df: DataFrame, path: str, dealt_by_day: bool = False
) -> None:
    """Write a model to a new directory, partitioning large models by day for partition pruning.

    Set ``dealt_by_day`` to skip the shuffle when ``df`` is already repartitioned by day.
    """
    partition_by = [DAY] if name in MODEL_TIME_COLUMNS else []
    output_df = with_day(df, MODEL_TIME_COLUMNS[name]) if partition_by else df
    write_files(
        output_df if dealt_by_day else repartition_for_write(output_df, partition_by),
        path,
        partition_by,
    )


def read_model(df: DataFrame, path: str) -> DataFrame:
    """Read the model stored at ``path``, selecting exactly the columns of ``df``."""
    return read_table(df.sparkSession, path).select(*df.columns)


def replace_model(
    name: str, df: DataFrame, warehouse_dir: str, dealt_by_day: bool = False
) -> DataFrame:
    """Overwrite a model's warehouse table and return a DataFrame that reads the new table."""
    path = posixpath.join(warehouse_dir, name)
    with draft_of(df.sparkSession, path) as staging_path:
        write_model(name, df, staging_path, dealt_by_day)
        publish(df.sparkSession, staging_path, path)
    return read_model(df, path)


def read_warehouse(
    spark: SparkSession, warehouse_dir: str, names: Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Read the named models from a warehouse directory, defaulting to all published models."""
    existing_names = set(Files(spark, warehouse_dir).names(warehouse_dir))
    if names is None:
        names = [name for name in MODELS if name in existing_names]
    missing = [name for name in names if name not in existing_names]
    if missing or not names:
        raise FileNotFoundError(
            f"{warehouse_dir} holds no {', '.join(missing) or 'models'}"
        )
    paths = [posixpath.join(warehouse_dir, name) for name in names]
    tables = run_together(spark, lambda path: read_table(spark, path), paths)
    return dict(zip(names, tables, strict=True))
