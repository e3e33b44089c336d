"""Warehouse build that quarantines invalid rows so that every model can be published."""

import math
import posixpath
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywind.defaults import AS_OF
from tallywind.functions.predicates import first_matching_reason
from tallywind.operators.checks import is_unlisted, mark_orphans
from tallywind.operators.dealing import repartition_by_input_size
from tallywind.operators.joins import union_all
from tallywind.plans.build import for_each_model
from tallywind.quality.rules import (
    Check,
    ParentCheck,
    RowCheck,
    ValueCheck,
    exists_in,
    non_negative,
    not_null,
)
from tallywind.sources.feeds import ORIGIN_COLUMNS, id_column, read_verified
from tallywind.sources.scratch import cached, materialize, scratch_folder
from tallywind.sources.tables import create_small_df, write_table
from tallywind.warehouse.catalog import Model, Models, open_models
from tallywind.warehouse.staging import staged_columns, standardise
from tallywind.warehouse.stored import MODEL_TIME_COLUMNS, replace_model

# Checks that downstream models would fail, applied in addition to the staging model's own.
EXTRA_CHECKS = {
    "events": [exists_in("user_id", "stg_users")],
    "incidents": [*not_null("duration_hours"), non_negative("duration_hours")],
}
# Feeds not listed here are keyed by their id column alone.
COMPOSITE_KEYS = {"telemetry": ("ts", "asset_id")}

DUPLICATE = "duplicate"
CONFLICT = "conflicting_key"
# Each write task sorts its partition, which takes about 150 bytes per row.
ROWS_PER_PART = 500_000
# Suspect rows also carry the raw record, and several salt buckets can hash to the same task.
SUSPECT_ROWS_PER_PARTITION = 50_000
BLOOM_FILTER_WORDS = 2**20


def build_warehouse_quarantined(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish all models from the valid rows and return the row counts.

    Rejected raw rows are written unchanged to ``quarantine_<feed>`` with their ``reason`` and
    origin. Exact duplicates are deduplicated; rows that share a key but differ are all rejected.
    """
    warehouse_dir = warehouse_dir or scratch_folder(spark)
    models = open_models(spark, source_dir, as_of)

    def build_model(model: Model, _: Sequence[tuple]) -> tuple[str, int, int]:
        if model.parents:
            model_df = models.define(model.name)
            stored_df = replace_model(
                model.name, model_df, warehouse_dir, dealt_by_day=model.row_wise
            )
            quarantined_count = 0
        else:
            (feed,) = model.inputs
            raw_df = read_verified(spark, source_dir, feed, origin=True)
            day = _day_number(model)
            partitions_per_day = _estimate_partitions_per_day(
                raw_df, day, ROWS_PER_PART
            )
            flagged_df = validate_feed(
                raw_df,
                model,
                models,
                least_tasks=math.ceil(sum(partitions_per_day.values())),
            )
            with cached(flagged_df.filter("in_doubt")) as suspect_df:
                valid_dfs = [
                    flagged_df.filter("NOT in_doubt"),
                    suspect_df.filter("reason IS NULL"),
                ]
                valid_df = union_all(valid_dfs).select(*staged_columns(feed))
                if model.name in MODEL_TIME_COLUMNS:
                    valid_df = _repartition_by_day(valid_df, day, partitions_per_day)
                stored_df = replace_model(
                    model.name, valid_df, warehouse_dir, dealt_by_day=True
                )
                rejected_df = suspect_df.filter("reason IS NOT NULL").select(
                    "raw.*", "reason"
                )
                path = posixpath.join(warehouse_dir, f"quarantine_{feed}")
                quarantined_count = write_table(rejected_df, path).count()
        models.use(model.name, stored_df)
        return model.name, stored_df.count(), quarantined_count

    counts = for_each_model(spark, build_model, waits_for=_parents_to_validate).values()
    return create_small_df(
        spark, counts, "model string, row_count bigint, quarantined_rows bigint"
    )


def validate_feed(
    raw_df: DataFrame,
    model: Model,
    models: Models,
    rows_per_part: int = SUSPECT_ROWS_PER_PARTITION,
    least_tasks: int = 1,
) -> DataFrame:
    """Return all staged rows of a feed, with a ``reason`` and the ``raw`` record for rejected ones.

    A row is ``in_doubt`` if it fails a check or may have a duplicate key. Those rows are
    materialized and validated in salt buckets of about ``rows_per_part``; all others pass through
    without a shuffle or sort. Keys are counted in at least ``least_tasks`` tasks.
    """
    (feed,) = model.inputs
    columns = staged_columns(feed)
    key = COMPOSITE_KEYS.get(feed, [id_column(feed)])
    df = standardise(raw_df, feed, [F.struct(*raw_df.columns).alias("raw")])
    df = _with_rejection_reason(df, _get_checks(model), models)
    df = _flag_possible_duplicates(df, raw_df, key, least_tasks)
    is_suspect = F.isnotnull("reason") | F.col("may_repeat")
    suspect_df = materialize(df.filter(is_suspect).select(*columns, "reason", "raw"))
    checked_df = _flag_duplicates(suspect_df, key, columns, rows_per_part).withColumn(
        "in_doubt", F.lit(True)
    )
    clean_df = (
        df.filter(~is_suspect).select(*columns).withColumn("in_doubt", F.lit(False))
    )
    return union_all([checked_df, clean_df])


def _flag_duplicates(
    suspect_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    rows_per_part: int,
) -> DataFrame:
    """Return the suspect rows with ``reason`` also set for duplicates and key conflicts.

    Rows are identified by source file and position, so deduplication is deterministic across task
    retries. The salt is derived from the position, so a hot key cannot skew a partition.
    """
    source_file, row_index = (F.col("raw")[name] for name in ORIGIN_COLUMNS)
    num_buckets = max(math.ceil(suspect_df.count() / rows_per_part), 1)
    position = F.struct(F.xxhash64(source_file).alias("file"), row_index.alias("row"))
    salted_df = suspect_df.withColumns(
        {
            "position": position,
            "place": F.pmod(F.xxhash64(source_file, row_index), num_buckets),
        }
    )
    combined_df = union_all(
        [
            salted_df,
            _summarise_duplicate_keys(salted_df.filter("reason IS NULL"), key, columns),
        ]
    )

    key_summary = F.max("verdict").over(Window.partitionBy(*key, "place"))
    is_duplicate = F.col("position") != F.col("verdict.original")
    duplicate_reason = first_matching_reason(
        [(CONFLICT, F.col("verdict.disagree")), (DUPLICATE, is_duplicate)]
    )
    return (
        repartition_by_input_size(combined_df, [*key, "place"], num_buckets)
        .withColumns({"is_row": F.isnull("verdict"), "verdict": key_summary})
        .filter("is_row")
        .withColumn("reason", F.coalesce("reason", duplicate_reason))
        .select(
            *columns, "reason", F.when(F.isnotnull("reason"), F.col("raw")).alias("raw")
        )
    )


def _flag_possible_duplicates(
    rows: DataFrame, raw_df: DataFrame, key: Sequence[str], least_tasks: int
) -> DataFrame:
    """Add ``may_repeat``, true for every duplicate key in ``raw_df`` and a few false positives.

    Duplicate keys are added to a broadcast Bloom filter of at most ``BLOOM_FILTER_WORDS`` words.
    As the filter fills up, more rows are checked unnecessarily.
    """
    key_hash = F.col("digest")
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(BLOOM_FILTER_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(digest >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    keys = repartition_by_input_size(raw_df.select(*key).dropna(), key, least_tasks)
    duplicate_keys = keys.groupBy(*key).count().filter("count > 1")
    key_hashes = duplicate_keys.select(F.xxhash64(*key).alias("digest"))
    bloom_filter = materialize(
        key_hashes.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    return (
        rows.withColumn("digest", F.xxhash64(*key))
        .join(F.broadcast(bloom_filter), word_index == F.col("word"), "left")
        .withColumn("may_repeat", F.col("bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("digest", "word", "bits")
    )


def _day_number(model: Model) -> Column:
    """Return a row's partition date as days since the Unix epoch, or 0 if it has none."""
    day = (
        F.to_date(MODEL_TIME_COLUMNS[model.name])
        if model.name in MODEL_TIME_COLUMNS
        else F.lit(None).cast("date")
    )
    return F.coalesce(F.unix_date(day), F.lit(0))


def _estimate_partitions_per_day(
    raw_df: DataFrame, day: Column, rows_per_part: int
) -> dict[int, float]:
    """Return the fractional number of partitions that each day needs, in date order."""
    counts = sorted(raw_df.groupBy(day).count().collect())
    return {epoch_day: count / rows_per_part for epoch_day, count in counts}


def _repartition_by_day(
    rows: DataFrame, day: Column, partitions_per_day: Mapping[int, float]
) -> DataFrame:
    """Range-partition distinct rows by day into even partitions of at most the target size.

    Boundaries are evenly spaced over the cumulative daily volume, since hash partitioning could
    send several large days to one task. Within a day, rows are distributed by row hash.
    """
    spark = rows.sparkSession
    total_size = sum(partitions_per_day.values())
    num_partitions = max(
        math.ceil(total_size),
        min(len(partitions_per_day), spark.sparkContext.defaultParallelism),
        1,
    )
    widths = [
        num_partitions * size / total_size for size in partitions_per_day.values()
    ]
    day_ranges = zip(
        partitions_per_day, accumulate(widths, initial=0.0), widths, strict=False
    )
    day_ranges_df = create_small_df(
        spark, day_ranges, "day int, start double, width double"
    )
    hash_fraction = F.pmod(F.xxhash64(*rows.columns), 2**32) / 2**32
    partition_id = (F.col("start") + F.col("width") * hash_fraction).cast("int")
    return (
        rows.join(F.broadcast(day_ranges_df), day == F.col("day"), "left")
        .select(*rows.columns, partition_id.alias("task"))
        .repartitionById(num_partitions, "task")
        .drop("task")
    )


def _get_checks(model: Model) -> list[Check]:
    return [*model.checks, *EXTRA_CHECKS.get(model.inputs[0], [])]


def _parents_to_validate(model: Model) -> list[str]:
    """Return the models to build first. Orphan checks need the validated users and assets."""
    return model.parents or [
        check.parent for check in _get_checks(model) if isinstance(check, ParentCheck)
    ]


def _with_rejection_reason(
    rows: DataFrame, checks: Sequence[Check], models: Models
) -> DataFrame:
    """Add ``reason``: the first row-level check that the row fails, or null."""
    reasons: list[tuple[str, Column]] = []
    for check in checks:
        if isinstance(check, RowCheck):
            reasons.append((str(check), check.violated()))
        elif isinstance(check, ValueCheck):
            reasons.append((str(check), is_unlisted(check.column, check.accepted)))
        elif isinstance(check, ParentCheck):
            flag_column = f"not_in_{check.parent}"
            rows = mark_orphans(rows, check.column, models[check.parent], flag_column)
            reasons.append((str(check), F.col(flag_column)))
    return rows.withColumn("reason", first_matching_reason(reasons))


def _summarise_duplicate_keys(
    valid_df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each duplicate key's conflict flag and first position, once per salt (``place``).

    Rows are compared by aggregating their hashes, so no task has to hold all rows of a key.
    """
    value_columns = [name for name in columns if name not in key]
    content_hash = F.xxhash64(*value_columns, *map(F.isnull, value_columns))
    key_summary = F.struct(
        (F.min("content") != F.max("content")).alias("disagree"),
        F.min("position").alias("original"),
    )
    return (
        valid_df.select(*key, content_hash.alias("content"), "position", "place")
        .groupBy(*key)
        .agg(
            F.count("*").alias("n"),
            key_summary.alias("verdict"),
            F.collect_set("place").alias("places"),
        )
        .filter("n > 1")
        .select(*key, "verdict", F.explode("places").alias("place"))
    )
