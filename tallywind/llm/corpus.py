"""Corpus loading and DataFrame helpers shared by all text operators."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.operators.joins import fits_broadcast
from tallywind.sources.files import Files
from tallywind.sources.scratch import materialize, scratch_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# These options make text in Parquet a third smaller than the default codec does.
TEXT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row whose text sorts last.

    Checks the id column for duplicates first, so texts are shuffled only if there are any.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if (
        valid_docs.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .agg(F.count("*"))
        .first()[0]
        == 0
    ):
        return valid_docs
    max_text_row = F.max_by(F.struct("*"), null_to_empty("text")).alias("row")
    return valid_docs.groupBy("doc_id").agg(max_text_row).select("row.*")


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by ``doc_id``."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``.

    The excluded ids grow with the corpus, so they are materialized to check their size. The anti
    join broadcasts them if they fit the session's threshold, and otherwise shuffles both sides.
    """
    ids = settle(excluded.select("doc_id"))
    ids = ids.hint("broadcast" if fits_broadcast(ids) else "shuffle_hash").alias(
        "dropped"
    )
    return docs.alias("docs").join(
        ids, F.expr("docs.doc_id = dropped.doc_id"), "left_anti"
    )


def settle(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` to a scratch table and clean up the upstream shuffle files.

    Those files are never read again, but Spark would otherwise keep them until garbage collection.
    """
    with _shuffle_cleanup(rows.sparkSession):
        return materialize(rows, **options)


@contextmanager
def settled(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``settle``, but yield a zstd-compressed scratch table that is deleted on exit."""
    spark = rows.sparkSession
    scratch_root = scratch_folder(rows.sparkSession)
    with Files(spark, scratch_root).temporary_folder(scratch_root) as folder:
        with _shuffle_cleanup(spark):
            rows.write.mode("append").options(**TEXT_WRITE_OPTIONS).parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. If contexts overlap, only the one that enabled it resets it."""
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING).lower() == "false"
    if was_disabled:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
