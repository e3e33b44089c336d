"""Readers and writers for plain Parquet tables.

A table is overwritten by staging the new version alongside it and renaming it into place, so a
failed or interrupted write never corrupts the version that readers see. The previous version is
kept under ``_replaced`` for rollback; expire that directory with a storage retention policy.
"""

import json
import posixpath
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywind.session import run_together
from tallywind.sources.files import Files, unique_name

DRAFTS_DIR = "_drafts"
BACKUP_DIR = "_replaced"
SCHEMA_FILE = "_schema.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DAY = "date_day"


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    spark = df.sparkSession
    with draft_of(spark, path) as staging_path:
        write_files(repartition_for_write(df, partition_by), staging_path, partition_by)
        publish(spark, staging_path, path)
    return read_with_schema_of(df, path)


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so that small partitions produce one file and large ones are split across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def with_day(df: DataFrame, time_column: str) -> DataFrame:
    """Add the date of ``time_column`` as ``date_day``, the partition column for large tables."""
    return df.withColumn(DAY, F.to_date(time_column))


def write_files(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` and a sidecar schema file to a new directory, without repartitioning."""
    df.write.partitionBy(*partition_by).parquet(path)
    Files(df.sparkSession, path).write_text(
        posixpath.join(path, SCHEMA_FILE), df.schema.json()
    )


def read_saved_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema saved by ``write_files``, or ``None`` if the table has no schema file."""
    fs = Files(spark, path)
    schema_path = posixpath.join(path, SCHEMA_FILE)
    if fs.is_folder(path) and fs.exists(schema_path):
        return StructType.fromJson(json.loads(fs.read_text(schema_path)))
    return None


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table in its original column order. A given or saved schema avoids inference."""
    schema = schema or read_saved_schema(spark, path) or spark.read.parquet(path).schema
    quoted_columns = ("`" + name.replace("`", "``") + "`" for name in schema.names)
    return spark.read.schema(schema).parquet(path).select(*quoted_columns)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite independent tables in ``output_dir`` concurrently and read them back."""
    written_dfs = run_together(
        spark,
        lambda name: write_table(tables[name], posixpath.join(output_dir, name)),
        tables,
    )
    return dict(zip(tables, written_dfs, strict=True))


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read a table known to have the same schema as ``df``, skipping schema inference."""
    return read_table(df.sparkSession, path, df.schema)


@contextmanager
def draft_of(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for a table's next version. Unpublished data is deleted on exit."""
    parent, name = _split_path(path)
    with Files(spark, path).temporary_folder(
        posixpath.join(parent, DRAFTS_DIR)
    ) as staging_dir:
        yield posixpath.join(staging_dir, name)


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move a fully staged table to ``path``, backing up the previous version."""
    backup_path = posixpath.join(backup_folder(path), unique_name())
    Files(spark, path).replace(staging_path, path, backup_path)


def restore(spark: SparkSession, path: str) -> None:
    """Restore the latest backup if ``publish`` was interrupted between its two renames."""
    fs = Files(spark, path)
    if fs.exists(path):
        return
    backup_dir = backup_folder(path)
    versions = fs.names(backup_dir)
    if versions:
        fs.move(posixpath.join(backup_dir, versions[-1]), path)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the top-level partition column, as they appear in directory names."""
    names = Files(spark, path).names(path)
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    values: Iterable[str] | None,
) -> DataFrame:
    """Read all or selected partitions without listing files in any others.

    The result is empty if the table does not exist yet.
    """
    if values is None:
        input_dirs = [path] if Files(spark, path).exists(path) else []
    else:
        existing_values = sorted(
            set(values).intersection(partition_values(spark, path, column))
        )
        input_dirs = [
            posixpath.join(path, f"{column}={value}") for value in existing_values
        ]
    reader = spark.read.schema(schema).option("basePath", path)
    df = (
        reader.parquet(*input_dirs)
        if input_dirs
        else create_small_df(spark, [], schema.toDDL())
    )
    return df.select(*schema.names)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the input file size scaled to the selected columns."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name."""
    run_together(spark, lambda name: tables[name].createOrReplaceTempView(name), tables)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def backup_folder(path: str) -> str:
    """Return the backup directory, alongside the table, that holds its replaced data."""
    parent, name = _split_path(path)
    return posixpath.join(parent, BACKUP_DIR, name)


def _split_path(path: str) -> tuple[str, str]:
    return posixpath.split(path.rstrip("/"))
