"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import posixpath
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallywind.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    In local mode this falls back to a temporary directory. On a cluster the setting is required,
    because a local temporary directory would not be shared between nodes.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallywind-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    parent = posixpath.join(shared_folder(spark), "tallywind")
    return Files(spark, parent).session_folder(parent)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage, lets several steps reuse the result, and gives Spark accurate size
    statistics. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    scratch_dir = scratch_folder(spark)
    rows.write.mode("append").options(**options).parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
