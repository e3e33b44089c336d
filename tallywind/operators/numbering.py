"""Consecutive row numbering without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywind.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``, as ``output_col``.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. Range boundaries are sampled, so the sorted rows are materialized before
    counting to prevent a task retry from moving rows between partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    sizes = partitioned.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_id").alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = sizes.select("_range", (rows_before - F.col("first") + 1).alias("_shift"))
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )
