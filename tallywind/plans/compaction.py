"""Compact the small files left by event loads into a few files per month.

Loads may write files anywhere in the table directory. Compaction rewrites their rows into
``month_start=<date>`` partitions, with each file sorted by event time. It stages and verifies the
new partitions and writes a manifest of the entries they supersede before committing by rename. If
a run is interrupted mid-commit, the next run completes it. Superseded files are moved to the
sibling ``_replaced`` directory. Loads must not write to the table during compaction.
"""

import json
import math
import posixpath
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallywind.operators.dealing import repartition_by_input_size
from tallywind.operators.joins import union_all
from tallywind.session import run_together
from tallywind.sources.feeds import SCHEMAS, read_feed_files
from tallywind.sources.files import Files
from tallywind.sources.listing import (
    CONCURRENT_FILE_OPERATIONS,
    DataFile,
    list_data_files,
    file_paths,
    escape_globs,
)
from tallywind.sources.merged import PENDING_DIR
from tallywind.sources.scratch import cached
from tallywind.sources.tables import (
    DAY,
    NULL_PARTITION,
    backup_folder,
    read_with_schema_of,
    create_small_df,
    with_day,
)

MONTH, STRETCH = "month_start", "stretch_start"
READY, SUPERSEDED = "ready", "_superseded.json"
TARGET_FILE_BYTES = 256 * 2**20
# Sorting takes about 150 bytes per row, many times the row's size on disk.
ROWS_PER_SORT = 500_000
MAX_CONCURRENT_RANGES = 4


def compact_events(
    spark: SparkSession, table_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a raw events table into files of about ``target_bytes`` and return monthly stats.

    A month is skipped if it has no new rows and at most twice its target file count.
    """
    fs = Files(spark, table_path)
    for name in fs.names(posixpath.join(table_path, PENDING_DIR)):
        _swap_in(spark, table_path, posixpath.join(table_path, PENDING_DIR, name))

    entries = _entries_to_rewrite(spark, table_path, target_bytes)
    rewritten_count = 0
    if entries:
        old_files = [file for entry_files in entries.values() for file in entry_files]
        df = _read(spark, [file.path for file in old_files])
        with fs.recovery_folder(posixpath.join(table_path, PENDING_DIR)) as pending:
            draft_dir = posixpath.join(pending, "draft")
            fs.make_folder(draft_dir)
            with fs.temporary_folder(pending) as temp_dir:
                _write_months(
                    df,
                    sum(file.size for file in old_files) / target_bytes,
                    draft_dir,
                    temp_dir,
                )
            rewritten_count, *hash_sums = _checksums(df)
            if _checksums(_read(spark, file_paths(spark, draft_dir))) != (
                rewritten_count,
                *hash_sums,
            ):
                raise OSError(
                    f"the files in {draft_dir} do not hold the rows that they should replace"
                )
            fs.write_text(
                posixpath.join(draft_dir, SUPERSEDED), json.dumps(list(entries))
            )
            fs.move(draft_dir, posixpath.join(pending, READY))
            _swap_in(spark, table_path, pending)

    compacted_df = _read(spark, file_paths(spark, table_path))
    return _compute_monthly_stats(
        compacted_df, least_tasks=rewritten_count // ROWS_PER_SORT + 1
    )


def _write_months(
    rows: DataFrame, target_file_count: float, draft_dir: str, temp_dir: str
) -> None:
    """Write each month with its share of ``target_file_count``, avoiding shuffles where possible.

    A month whose files are too large to sort in one task is split into date ranges, which are
    sorted separately and concatenated. Any other month is a single range. Most rows of an input
    file fall in one primary range and are read directly from that file. The out-of-range rows are
    first spilled to ``temp_dir``, partitioned by range.
    """
    spark = rows.sparkSession
    columns = list(SCHEMAS["events"])
    file_stats, daily_counts = _collect_row_counts(rows)
    primary_days = {}
    month_counts = Counter()
    primary_month_counts = Counter()
    primary_day_counts = Counter()
    for file, month, row_count, primary_day, primary_day_count in sorted(
        file_stats, key=lambda row: -row["count"]
    ):
        month_counts[month] += row_count
        if file not in primary_days:
            primary_days[file] = primary_day
            primary_month_counts[month] += row_count
            primary_day_counts[month] += primary_day_count
    files_per_month = {
        month: math.ceil(target_file_count * n / month_counts.total())
        for month, n in month_counts.items()
    }
    large_months = [
        m
        for m, n in month_counts.most_common()
        if m and n > files_per_month[m] * ROWS_PER_SORT
    ]
    # Files spanning many days, such as previously compacted ones, would spill most rows if split.
    range_starts, ranges_by_month = _plan_date_ranges(
        daily_counts,
        [m for m in large_months if primary_day_counts[m] >= month_counts[m] / 2],
    )
    primary_ranges = {file: range_starts[day] for file, day in primary_days.items()}
    paths_by_range = defaultdict(list)
    for file, primary_range in primary_ranges.items():
        paths_by_range[primary_range].append(unquote(file))
    out_of_range_df = _spill_out_of_range_rows(
        rows, primary_ranges, range_starts, posixpath.join(temp_dir, "strays")
    )

    def read_range(start: date | None) -> tuple[DataFrame, DataFrame]:
        range_days = [
            day for day, range_start in range_starts.items() if range_start == start
        ]
        day = F.to_date("event_ts")
        in_range = day.between(start, max(range_days)) if start else F.isnull(day)
        spilled_df = out_of_range_df.filter(F.col(STRETCH).eqNullSafe(F.lit(start)))
        return _read(spark, paths_by_range[start]).filter(in_range).select(
            *columns
        ), spilled_df.select(*columns)

    def write_small_month(month: date | None) -> None:
        (start,), num_files = ranges_by_month[month], files_per_month[month]
        primary_df, spilled_df = read_range(start)
        num_splits = primary_df.rdd.getNumPartitions() if num_files > 1 else 1
        # Coalescing gives even files only with enough splits, and if spilled rows fit in one more.
        if (
            num_splits >= num_files
            and (month_counts[month] - primary_month_counts[month]) * num_files
            <= month_counts[month] / 2
        ):
            merged_df = primary_df.union(spilled_df.coalesce(1)).coalesce(num_files)
        else:
            merged_df = primary_df.union(spilled_df).repartition(num_files)
        sorted_df = merged_df.sortWithinPartitions("event_ts") if month else merged_df
        sorted_df.write.parquet(posixpath.join(draft_dir, _partition_folder(month)))

    def write_large_month(month: date) -> None:
        with Files(spark, temp_dir).temporary_folder(temp_dir) as sorted_dir:

            def write_sorted_range(start: date) -> None:
                sorted_df = _sort_by_time(
                    union_all(read_range(start)), ranges_by_month[month][start]
                )
                sorted_df.write.parquet(posixpath.join(sorted_dir, str(start)))

            run_together(
                spark, write_sorted_range, ranges_by_month[month], MAX_CONCURRENT_RANGES
            )
            target_dir = posixpath.join(draft_dir, _partition_folder(month))
            _concatenate_files(
                rows.select(*columns), sorted_dir, files_per_month[month], target_dir
            )

    small_months = [
        month for month, _ in month_counts.most_common() if month not in large_months
    ]
    run_together(spark, write_large_month, large_months)
    run_together(spark, write_small_month, small_months, CONCURRENT_FILE_OPERATIONS)


def _collect_row_counts(rows: DataFrame) -> tuple[list[Row], list[Row]]:
    """Collect row counts per file and month (with the largest day and its count), and per day."""
    with cached(
        with_day(rows, "event_ts").groupBy("source_file", MONTH, DAY).count()
    ) as counts_df:
        file_stats_df = counts_df.groupBy("source_file", MONTH).agg(
            F.sum("count").alias("count"), F.max_by(DAY, "count"), F.max("count")
        )
        return (
            file_stats_df.collect(),
            counts_df.groupBy(MONTH, DAY).sum("count").collect(),
        )


def _plan_date_ranges(
    days: Sequence[Row], months_to_split: Collection[date]
) -> tuple[dict, dict]:
    """Return the range start date for each day, and the row count per range for each month."""
    range_starts = {}
    ranges_by_month = defaultdict(Counter)
    start = None
    for month, day, row_count in sorted(
        days, key=lambda row: (row[DAY] is None, row[DAY])
    ):
        range_counts = ranges_by_month[month]
        if not range_counts or (
            month in months_to_split and range_counts[start] + row_count > ROWS_PER_SORT
        ):
            start = day
        range_starts[day] = start
        range_counts[start] += row_count
    return range_starts, ranges_by_month


def _spill_out_of_range_rows(
    rows: DataFrame, primary_ranges: dict, range_starts: dict, spill_dir: str
) -> DataFrame:
    """Write the rows that fall outside their file's primary date range, partitioned by range."""
    spark = rows.sparkSession
    file_ranges_df = create_small_df(
        spark, primary_ranges.items(), "source_file string, home date"
    )
    day_ranges_df = create_small_df(
        spark, range_starts.items(), f"{DAY} date, {STRETCH} date"
    )
    out_of_range_df = (
        with_day(rows, "event_ts")
        .join(F.broadcast(day_ranges_df), DAY, "left")
        .join(F.broadcast(file_ranges_df), "source_file")
        .filter(f"NOT {STRETCH} <=> home")
        .select(*SCHEMAS["events"], STRETCH)
    )
    out_of_range_df.write.partitionBy(STRETCH).parquet(spill_dir)
    return read_with_schema_of(out_of_range_df, spill_dir)


def _sort_by_time(rows: DataFrame, row_count: int) -> DataFrame:
    """Sort rows by event time, shuffling only if there are too many for one task."""
    if row_count <= ROWS_PER_SORT:
        return rows.coalesce(1).sortWithinPartitions("event_ts")
    # The input partition ID breaks ties even between identical rows and is stable on task retry.
    return (
        rows.withColumn("split", F.spark_partition_id())
        .repartitionByRange(math.ceil(row_count / ROWS_PER_SORT), "event_ts", "split")
        .drop("split")
        .sortWithinPartitions("event_ts")
    )


def _concatenate_files(
    schema_df: DataFrame, source_dir: str, num_files: int, target_dir: str
) -> None:
    """Concatenate the files under ``source_dir`` in path order into at most ``num_files`` files."""
    spark = schema_df.sparkSession
    fs = Files(spark, source_dir)
    paths = file_paths(spark, source_dir)
    num_files = min(num_files, len(paths))
    fs.make_folder(target_dir)

    def write_file(index: int) -> None:
        input_paths = paths[
            len(paths) * index // num_files : len(paths) * (index + 1) // num_files
        ]
        # Concurrent jobs cannot write to the same directory.
        job_dir = posixpath.join(source_dir, f"joined-{index}")
        combined_df = union_all(
            read_with_schema_of(schema_df, path) for path in escape_globs(input_paths)
        )
        combined_df.coalesce(1).write.parquet(job_dir)
        for path in file_paths(spark, job_dir):
            fs.move(path, posixpath.join(target_dir, posixpath.basename(path)))

    run_together(spark, write_file, range(num_files))


def _compute_monthly_stats(rows: DataFrame, least_tasks: int) -> DataFrame:
    """Compute monthly stats. IDs are counted separately to avoid shuffling other columns."""
    ids_df = rows.filter("event_id IS NOT NULL").select(MONTH, "event_id")
    distinct_ids_df = repartition_by_input_size(
        ids_df, ids_df.columns, least_tasks
    ).distinct()
    id_counts_df = distinct_ids_df.groupBy(MONTH).agg(F.count("*").alias("ids"))
    load_stats_df = rows.groupBy(
        MONTH, "source_file", F.to_date("loaded_at").alias("load_day")
    ).agg(F.count("*").alias("n"), F.max("loaded_at").alias("loaded_at"))
    return (
        union_all([load_stats_df, id_counts_df])
        .groupBy(MONTH)
        .agg(
            F.sum("n").alias("row_count"),
            F.coalesce(F.sum("ids"), F.lit(0)).alias("distinct_ids"),
            F.count_distinct("load_day").alias("load_days"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count_distinct("source_file").alias("file_count"),
        )
    )


def _partition_folder(month: date | None) -> str:
    return f"{MONTH}={month or NULL_PARTITION}"


def _read(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    df = read_feed_files(spark, paths, "events", origin=True)
    return df.withColumn(MONTH, F.trunc("event_ts", "month"))


def _entries_to_rewrite(
    spark: SparkSession, table_path: str, target_bytes: int
) -> dict[str, list[DataFile]]:
    """Map each top-level entry of the table directory that needs compaction to its data files."""
    root = Files(spark, table_path).qualified(table_path)
    entries = defaultdict(list)
    for file in list_data_files(spark, table_path):
        entries[file.path.removeprefix(root + "/").split("/")[0]].append(file)
    partitions = {
        name: files for name, files in entries.items() if name.startswith(f"{MONTH}=")
    }
    if not partitions:
        return entries
    unpartitioned_paths = [
        file.path
        for name in entries.keys() - partitions.keys()
        for file in entries[name]
    ]
    affected_months = (
        _read(spark, unpartitioned_paths).select(MONTH).distinct().collect()
    )
    unchanged_partitions = partitions.keys() - {
        _partition_folder(month) for (month,) in affected_months
    }
    for name in unchanged_partitions:
        if len(partitions[name]) <= 2 * -(
            -sum(file.size for file in partitions[name]) // target_bytes
        ):
            del entries[name]
    return entries


def _checksums(rows: DataFrame) -> tuple:
    """Return the row count and two sums of row hashes, used to detect lost or changed rows."""

    def sum_hashes(seed: int) -> Column:
        columns = SCHEMAS["events"]
        row_hash = F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
        return F.sum(row_hash.cast("decimal(28,0)"))

    return tuple(rows.agg(F.count("*"), sum_hashes(1), sum_hashes(2)).first())


def _swap_in(spark: SparkSession, table_path: str, pending: str) -> None:
    """Back up superseded entries and move the new partitions in, skipping completed steps."""
    fs = Files(spark, table_path)
    ready_dir = posixpath.join(pending, READY)
    manifest_path = posixpath.join(ready_dir, SUPERSEDED)
    if not fs.exists(manifest_path):
        return
    backup_dir = posixpath.join(backup_folder(table_path), posixpath.basename(pending))
    fs.make_folder(backup_dir)

    def move_all(names: Sequence[str], source_dir: str, target_dir: str) -> None:
        def move_entry(name: str) -> None:
            fs.move(posixpath.join(source_dir, name), posixpath.join(target_dir, name))

        run_together(spark, move_entry, names, CONCURRENT_FILE_OPERATIONS)

    superseded = set(json.loads(fs.read_text(manifest_path)))
    move_all(
        sorted(superseded.difference(fs.names(backup_dir))), table_path, backup_dir
    )
    move_all(
        [name for name in fs.names(ready_dir) if name.startswith(MONTH)],
        ready_dir,
        table_path,
    )
    move_all([SUPERSEDED], ready_dir, backup_dir)
