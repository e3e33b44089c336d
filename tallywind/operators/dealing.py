"""Repartitioning that scales the partition count with the input to bound partition size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# A row takes a few bytes in Parquet, but about a hundred in a hash table or sort buffer.
FILE_BYTES_PER_TASK = 4 * 2**20
FILE_BYTES_PER_CORE = 2**18
MAX_TASKS = 2**15


def repartition_by_input_size(
    rows: DataFrame, keys: Sequence[str], least_tasks: int = 1
) -> DataFrame:
    """Repartition by ``keys``, with one partition for every few megabytes of input files.

    Intended for high-cardinality keys. By default, Spark would partially aggregate each input split
    in a hash table of nearly all its rows, then coalesce shuffle partitions by compressed size.
    Rows with the same key go to one partition, where an aggregation needs one entry for them.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    input_bytes = sum(leaf_sizes)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if input_bytes >= spark._jconf.defaultSizeInBytes():
        return rows.repartition(max(shuffle_partitions, least_tasks), *keys)
    tasks_by_cores = min(
        input_bytes // FILE_BYTES_PER_CORE, spark.sparkContext.defaultParallelism
    )
    tasks_by_size = min(
        -(-input_bytes // FILE_BYTES_PER_TASK), max(MAX_TASKS, shuffle_partitions)
    )
    return rows.repartition(max(tasks_by_size, tasks_by_cores, least_tasks), *keys)
