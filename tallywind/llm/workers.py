"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywind.sources.files import Files
from tallywind.sources.scratch import scratch_folder

Batches = Iterable[pa.RecordBatch]

_contexts_with_package: WeakSet = WeakSet()
_package_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so they don't need it installed."""
    with _package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = posixpath.join(scratch_folder(spark), "tallywind-modules.zip")
        Files(spark, path).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func``, which may import this package, to each partition's Arrow batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Iterable[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def split_batches_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds under ``max_bytes`` of ``column``, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, offsets = np.unique(
            (np.cumsum(sizes) - sizes) // max_bytes, return_index=True
        )
        for offset, length in zip(
            offsets, np.diff(offsets, append=len(batch)), strict=True
        ):
            yield batch.slice(offset, length)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending = None
    for batch in batches:
        if not len(batch):
            continue
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = pc.index(combined[key], combined[key][-1]).as_py()
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending
