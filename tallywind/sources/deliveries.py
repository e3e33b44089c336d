"""Track which feed files have been ingested into a table.

The new files discovered by a run form a *delivery*. It is recorded in a write-ahead log before any
rows are merged, so an interrupted run resumes with exactly the same batches. File discovery does
not depend on arrival times: a new file is ingested regardless of how old its rows are.
"""

import json
import posixpath
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallywind.sources.files import Files, unique_name
from tallywind.sources.listing import DataFile, list_data_files

DELIVERIES_DIR = "_deliveries"


class Delivery(NamedTuple):
    """A set of files to merge, split into batches at the arrival times in ``cuts``.

    If ``restates`` is true, this is a full refresh that includes previously merged files.
    """

    name: str
    files: list[DataFile]
    cuts: list[datetime]
    restates: bool


def unmerged_deliveries(
    spark: SparkSession, feed_path: str, table_path: str, cutoffs: Sequence[datetime]
) -> Iterator[Delivery]:
    """Yield any delivery left open by an interrupted run, then a delivery of all new files.

    Each delivery is marked closed when the caller advances the iterator. Merged files can safely
    be expired from the feed. A file rewritten in place triggers a full refresh, because its new
    rows cannot be distinguished from the old ones.
    """
    fs = Files(spark, table_path)
    log_dir = posixpath.join(table_path, DELIVERIES_DIR)
    history = _read_delivery_log(spark, fs, log_dir)
    if history and not fs.exists(_closed_marker_path(log_dir, history[-1])):
        yield history[-1]
        fs.write_text(_closed_marker_path(log_dir, history[-1]), "")

    ingested_files = {file for delivery in history for file in delivery.files}
    current_files = list_data_files(spark, feed_path)
    new_files = [file for file in current_files if file not in ingested_files]
    rewritten_paths = {file.path for file in new_files} & {
        file.path for file in ingested_files
    }
    if new_files:
        name = f"{len(history):09d}"
        fields = (
            (current_files, [], True)
            if rewritten_paths
            else (new_files, sorted(set(cutoffs)), False)
        )
        delivery = Delivery(name, *fields)
        staging_path = posixpath.join(log_dir, f"_draft-{unique_name()}")
        fs.write_text(staging_path, json.dumps(delivery, default=datetime.isoformat))
        fs.move(staging_path, posixpath.join(log_dir, f"{name}.json"))
        yield delivery
        fs.write_text(_closed_marker_path(log_dir, delivery), "")


def _closed_marker_path(log_dir: str, delivery: Delivery) -> str:
    return posixpath.join(log_dir, f"_closed-{delivery.name}")


def _read_delivery_log(spark: SparkSession, fs: Files, log_dir: str) -> list[Delivery]:
    paths = [
        posixpath.join(log_dir, name)
        for name in fs.names(log_dir)
        if name.endswith(".json")
    ]
    lines = spark.read.text(paths).collect() if paths else []
    return sorted(
        Delivery(
            name,
            [DataFile(*file) for file in files],
            [*map(datetime.fromisoformat, cutoffs)],
            full_refresh,
        )
        for name, files, cutoffs, full_refresh in (
            json.loads(line) for (line,) in lines
        )
    )
