"""Helpers for listing a table's data files and reading a specific subset of them."""

import posixpath
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallywind.session import run_together

LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
CONCURRENT_FILE_OPERATIONS = 32


class DataFile(NamedTuple):
    """A file's path, size in bytes and modification time in epoch microseconds."""

    path: str
    size: int
    written: int


def file_paths(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the paths of the data files at or under ``path``."""
    return sorted(map(unquote, _read_file_listing(spark, path).inputFiles()))


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """Recursively list data files with their size and modification time, without opening them."""
    metadata_df = _read_file_listing(spark, path).selectExpr(
        "path", "length", "unix_micros(modificationTime)"
    )
    return sorted(DataFile(*row) for row in metadata_df.collect())


def stream_file_paths(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each data file, with at most ``max_files`` per micro-batch."""
    # By default Spark ignores files that are more than a week older than the newest file.
    reader = spark.readStream.format("binaryFile").schema(LISTING_SCHEMA)
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    parent, name = posixpath.split(path)
    # A file stream source requires a directory or a glob; this glob also matches a single file.
    return reader.load(posixpath.join(parent, "{" + name + "}")).select("path")


def escape_globs(paths: Sequence[str]) -> list[str]:
    """Escape glob characters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]


def group_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Group Parquet files by the schema in their footers."""
    reader_cls, converter_cls, path_cls = (
        getattr(spark._jvm, f"org.apache.{name}")
        for name in (
            "parquet.hadoop.ParquetFileReader",
            "parquet.format.converter.ParquetMetadataConverter",
            "hadoop.fs.Path",
        )
    )
    read_footer = reader_cls.readFooter
    skip_row_groups = converter_cls.SKIP_ROW_GROUPS
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def read_schema(path: str) -> str:
        footer = read_footer(hadoop_conf, path_cls(path), skip_row_groups)
        return footer.getFileMetaData().getSchema().toString()

    paths_by_schema = defaultdict(list)
    schemas = run_together(spark, read_schema, paths, CONCURRENT_FILE_OPERATIONS)
    for path, schema in zip(paths, schemas, strict=True):
        paths_by_schema[schema].append(path)
    return list(paths_by_schema.values())


def _read_file_listing(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
