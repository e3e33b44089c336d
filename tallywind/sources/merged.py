"""A partitioned Parquet table with exactly-once batch merges.

A merge reads only the affected partitions, stages their new contents under ``_pending`` and
renames them into place, as ``write_table`` does for a whole table. A merge interrupted during the
renames is rolled forward by the next one, never recomputed from a partially updated table. Commit
markers are stored under ``_batches``. Only one job may write to a table at a time.
"""

import posixpath
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywind.session import run_together
from tallywind.sources.files import Files
from tallywind.sources.listing import CONCURRENT_FILE_OPERATIONS
from tallywind.sources.tables import (
    NULL_PARTITION,
    BACKUP_DIR,
    repartition_for_write,
    read_partitions,
)

Combine = Callable[[DataFrame, DataFrame], DataFrame]

COMMITTED_BATCHES_DIR = "_batches"
PENDING_DIR = "_pending"
READY_PREFIX = "ready-"


def make_sum_combiner(keys: Sequence[str]) -> Combine:
    """Return a combiner that unions existing and new rows and sums non-key columns per key."""

    def sum_by_key(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in existing_df.columns if name not in keys
        ]
        return existing_df.unionByName(changes_df).groupBy(*keys).agg(*sums)

    return sum_by_key


class MergedTable:
    """A table with a DDL ``schema``, partitioned by one of its date or integer columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._partition = partition_column
        self._files = Files(spark, path)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all or selected partitions. The result is empty if the table does not exist yet."""
        return read_partitions(
            self._spark, self._path, self._schema, self._partition, partitions
        )

    def finished_batches(self) -> list[str]:
        """Return the sorted names of the batches committed to the table."""
        return self._files.names(self._inside(COMMITTED_BATCHES_DIR))

    def recover(self) -> None:
        """Roll forward any merge that was interrupted after its partitions were staged."""
        for name in self._files.names(self._inside(PENDING_DIR)):
            for entry in self._files.names(self._inside(PENDING_DIR, name)):
                if entry.startswith(READY_PREFIX):
                    self._swap_in(
                        self._inside(PENDING_DIR, name),
                        entry.removeprefix(READY_PREFIX),
                    )

    def merge(
        self,
        batch_name: str,
        changes_df: DataFrame,
        combine: Combine,
        find_superseded: Combine | None = None,
    ) -> None:
        """Merge a batch, skipping it if ``batch_name`` has already been committed.

        ``changes_df`` must include the partition column. It is evaluated twice, so cache it if it
        is expensive to compute. ``combine(existing_df, changes_df)`` returns the new contents of
        the affected partitions. If a change can replace a row in another partition,
        ``find_superseded(table_df, changes_df)`` must return at least those existing rows.
        """
        self.recover()
        if self._files.exists(self._inside(COMMITTED_BATCHES_DIR, batch_name)):
            return
        changed_partitions = self._partitions_of(changes_df)
        if not changed_partitions:
            return
        superseded_partitions = set()
        if find_superseded and self._files.exists(self._inside(COMMITTED_BATCHES_DIR)):
            superseded_partitions = self._partitions_of(
                find_superseded(self.read(), changes_df)
            )
        merged_df = combine(
            self.read(changed_partitions | superseded_partitions), changes_df
        ).to(self._schema)
        self._replace(
            batch_name,
            repartition_for_write(merged_df, [self._partition]),
            superseded_partitions,
        )

    def _replace(
        self, batch_name: str, df: DataFrame, maybe_empty_partitions: Iterable[str]
    ) -> None:
        with self._files.recovery_folder(self._inside(PENDING_DIR)) as pending_dir:
            staging_path = posixpath.join(pending_dir, "draft")
            df.write.partitionBy(self._partition).parquet(staging_path)
            partition_dirs = [
                posixpath.join(staging_path, f"{self._partition}={value}")
                for value in maybe_empty_partitions
            ]
            run_together(
                self._spark,
                self._files.make_folder,
                partition_dirs,
                CONCURRENT_FILE_OPERATIONS,
            )
            # This rename is the commit point; any run can safely retry the remaining steps.
            self._files.move(
                staging_path, posixpath.join(pending_dir, READY_PREFIX + batch_name)
            )
            self._swap_in(pending_dir, batch_name)

    def _swap_in(self, pending_dir: str, batch_name: str) -> None:
        if self._files.exists(self._inside(COMMITTED_BATCHES_DIR, batch_name)):
            return
        ready_dir = posixpath.join(pending_dir, READY_PREFIX + batch_name)
        backup_dir = self._inside(BACKUP_DIR, posixpath.basename(pending_dir))

        def swap_partition(name: str) -> None:
            staging_path = posixpath.join(ready_dir, name)
            backup_path = posixpath.join(backup_dir, name)
            self._files.replace(staging_path, self._inside(name), keep_as=backup_path)

        partition_names = [
            name
            for name in self._files.names(ready_dir)
            if name.startswith(self._partition + "=")
        ]
        run_together(
            self._spark, swap_partition, partition_names, CONCURRENT_FILE_OPERATIONS
        )
        self._files.write_text(self._inside(COMMITTED_BATCHES_DIR, batch_name), "")

    def _partitions_of(self, df: DataFrame) -> set[str]:
        values = df.select(self._partition).distinct().collect()
        return {NULL_PARTITION if value is None else str(value) for (value,) in values}

    def _inside(self, *parts: str) -> str:
        return posixpath.join(self._path, *parts)
