"""Sorting of reports for presentation."""

from pyspark.sql import Column, DataFrame


def sort_small_report(report: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a report that has a small, fixed number of rows per day or month for any input size.

    Uses a single partition, because ``orderBy`` would compute the report twice to sample range
    boundaries.
    """
    return report.repartition(1).sortWithinPartitions(*order_by)
