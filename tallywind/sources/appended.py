"""An append-only Parquet table with exactly-once writes for streaming micro-batches.

The table is partitioned by ``month`` and ``batch_id``, so a replayed batch overwrites only its own
partitions. Files are sorted by time to enable data skipping on short date ranges.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywind.functions.times import timestamp_literal
from tallywind.sources.tables import partition_values, read_partitions

PARTITIONS = ("month", "batch_id")


class AppendedTable:
    """A table with a DDL ``schema``, partitioned by the month of the non-null ``time_column``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(f"{schema}, month date, batch_id bigint")
        self._columns = [name for name in self._schema.names if name not in PARTITIONS]
        self._time = time_column

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        return self._read().select(*self._columns)

    def read_between(self, start: datetime, end: datetime = datetime.max) -> DataFrame:
        """Read rows from ``start`` to ``end`` inclusive, along with their ``batch_id``."""
        months = partition_values(self._spark, self._path, "month")
        bounds = str(start.date().replace(day=1)), str(end.date())
        df = self._read(month for month in months if bounds[0] <= month <= bounds[1])
        return df.filter(
            F.col(self._time).between(timestamp_literal(start), timestamp_literal(end))
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch without deduplicating it, producing one file per task and month."""
        batch_df = df.select(
            *self._columns,
            F.trunc(self._time, "month").alias("month"),
            F.lit(batch_id).alias("batch_id"),
        )
        writer = batch_df.sortWithinPartitions(
            *PARTITIONS, self._time
        ).write.partitionBy(*PARTITIONS)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )

    def append_new(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append the distinct rows not seen in earlier batches, and read them back.

        Rows must not contain nulls. Duplicates share a timestamp, so only the dates in this batch
        are scanned. This catches arbitrarily late duplicates without the unbounded executor state
        that ``dropDuplicates`` accumulates when it has no watermark.
        """
        new_df = df.select(*self._columns).distinct()
        months = None
        if partition_values(self._spark, self._path, "month"):
            date_expr = F.to_date(self._time)
            batch_dates = [
                date for (date,) in df.select(date_expr).distinct().collect()
            ]
            if not batch_dates:
                return new_df
            months = {str(date.replace(day=1)) for date in batch_dates}
            date_filter = (
                F.col(self._time) >= timestamp_literal(min(batch_dates))
            ) & date_expr.isin(batch_dates)
            existing_df = self._read(months).filter(
                (F.col("batch_id") < batch_id) & date_filter
            )
            new_df = new_df.join(existing_df, self._columns, "left_anti")
        self.append(batch_id, new_df)
        return (
            self._read(months)
            .filter(F.col("batch_id") == batch_id)
            .select(*self._columns)
        )

    def _read(self, months: Iterable[str] | None = None) -> DataFrame:
        return read_partitions(self._spark, self._path, self._schema, "month", months)
