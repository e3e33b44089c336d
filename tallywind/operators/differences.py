"""Row-level diffs between two versions of a table."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.functions.predicates import any_of
from tallywind.sources.tables import create_small_df

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"

# Floating-point sums depend on summation order, so two builds may not match exactly.
RELATIVE_TOLERANCE = 1e-9

SLICES_PER_DAY = 16
MAX_SLICES = 2**20


class SliceDiff(NamedTuple):
    """Result of comparing two versions by checksum: the changed slices and their days."""

    rows_before: int
    changed: set[int]
    days: set[int | None]

    def on_changed_day(self, dated_by: str) -> Column:
        """Return whether a row falls on a changed day. Null dates count as a separate day."""
        days = sorted(self.days - {None})
        # The IN list is sufficient, but the lower bound is cheaper and allows predicate pushdown.
        is_recent = F.col(dated_by) >= F.date_from_unix_date(
            F.lit(min(days, default=0))
        )
        is_changed_day = (
            F.isnotnull(dated_by) & is_recent & _epoch_day(dated_by).isin(days)
        )
        return (
            is_changed_day | F.isnull(dated_by) if None in self.days else is_changed_day
        )


def diff_rows(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str] = (),
    dated_by: str | None = None,
    slice_diff: SliceDiff | None = None,
) -> DataFrame:
    """Return differing rows as ``change``, ``copies``, and the structs ``before`` and ``after``.

    Rows are matched on ``keys``, which must be unique in each version. Without keys, whole rows
    are compared exactly and ``copies`` is the absolute difference in row counts. Null equals null
    and NaN equals NaN. Both modes use a single aggregation, so duplicates are combined map-side.

    If ``dated_by`` names a column, each day is split into slices that are first compared by 128-bit
    checksum, and only changed slices are shuffled. Pass ``slice_diff`` to reuse the result of
    ``compare_slices``. Neither version is scanned if ``has_same_plan_and_files`` is true.
    """
    combined = _union_versions(before, after)
    if has_same_plan_and_files(before, after):
        combined = combined.limit(0)
    elif dated_by:
        slice_diff = slice_diff or compare_slices(before, after, keys, dated_by)
        combined = _filter_to_changed_slices(
            combined, slice_diff, keys or before.columns, dated_by
        )
    return _find_changed_rows(combined, dict(before.dtypes), keys)


def has_same_plan_and_files(before: DataFrame, after: DataFrame) -> bool:
    """Return whether two versions share a query plan and input files, and so cannot differ."""
    same_plan = before.columns == after.columns and before.sameSemantics(after)
    return same_plan and set(before.inputFiles()) == set(after.inputFiles())


def propagate_diff(
    input_diff: DataFrame, transform: Callable[..., DataFrame]
) -> DataFrame:
    """Compute the output diff of a row-wise ``transform`` from the diff of its input.

    Neither table has a key. ``transform`` must pass through the columns in its ``keep`` argument.
    """
    deltas = input_diff.selectExpr(
        "coalesce(after, before) AS row", "if(after IS NULL, -copies, copies) AS _side"
    )
    transformed = transform(deltas.select("row.*", "_side"), keep=["_side"])
    return _find_changed_rows(transformed, dict(transformed.drop("_side").dtypes), ())


def compare_slices(
    before: DataFrame, after: DataFrame, keys: Sequence[str], dated_by: str
) -> SliceDiff:
    """Compare slice checksums, scanning each version once and collecting a few rows per day."""
    columns = before.columns
    row_hashes = [
        F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns)) for seed in range(2)
    ]
    # Split each hash into 32-bit halves so the sums don't overflow.
    terms = [
        "1",
        *(f"{name} {shift}" for name in "ab" for shift in (">> 32", "<< 32 >> 32")),
    ]
    differs = any_of(F.expr(f"sum(side * ({term})) != 0") for term in terms)
    slice_stats = (
        _union_versions(before, after)
        .select(
            _epoch_day(dated_by),
            _slice_id(keys or columns, dated_by),
            "_side",
            *row_hashes,
        )
        .toDF("day", "slice", "side", "a", "b")
        .groupBy("day", "slice")
        .agg(
            differs.alias("differs"), F.count_if(F.col("side") < 0).alias("rows_before")
        )
        .collect()
    )
    return SliceDiff(
        rows_before=sum(row.rows_before for row in slice_stats),
        changed={row.slice for row in slice_stats if row.differs},
        days={row.day for row in slice_stats if row.differs},
    )


def _union_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn("_side", F.lit(-1)).unionByName(
        after.withColumn("_side", F.lit(1))
    )


def _find_changed_rows(
    combined: DataFrame, dtypes: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    row, side = F.struct(*dtypes), F.col("_side")
    old = F.when(side < 0, row)
    new = F.when(side > 0, row)
    if keys:
        differs = [
            _differs(name, dtype) for name, dtype in dtypes.items() if name not in keys
        ]
        pairs = (
            combined.groupBy(*keys)
            .agg(
                F.max(old).alias("before"),
                F.max(new).alias("after"),
                F.lit(1).alias("copies"),
            )
            .filter(any_of([F.isnull("before"), F.isnull("after"), *differs]))
        )
    else:
        pairs = (
            combined.groupBy(*dtypes)
            .agg(F.sum(side).alias("_side"))
            .filter(side != 0)
            .select(
                old.alias("before"), new.alias("after"), F.abs(side).alias("copies")
            )
        )
    change = (
        F.when(F.isnull("before"), ADDED)
        .when(F.isnull("after"), REMOVED)
        .otherwise(CHANGED)
    )
    return pairs.select(
        change.alias("change"), F.col("copies").cast("long"), "before", "after"
    )


def _epoch_day(dated_by: str) -> Column:
    return F.unix_date(F.to_date(dated_by))


def _slice_id(hash_cols: Sequence[str], dated_by: str) -> Column:
    day = F.coalesce(_epoch_day(dated_by), F.lit(0)).cast("long")
    bucket = F.pmod(F.xxhash64(*hash_cols), F.lit(SLICES_PER_DAY))
    return F.pmod(day * SLICES_PER_DAY + bucket, F.lit(MAX_SLICES))


def _filter_to_changed_slices(
    combined: DataFrame, slice_diff: SliceDiff, hash_cols: Sequence[str], dated_by: str
) -> DataFrame:
    changed = create_small_df(
        combined.sparkSession,
        [(slice_id,) for slice_id in slice_diff.changed],
        "_slice bigint",
    )
    return combined.filter(slice_diff.on_changed_day(dated_by)).join(
        F.broadcast(changed),
        _slice_id(hash_cols, dated_by) == F.col("_slice"),
        "left_semi",
    )


def _differs(column: str, dtype: str) -> Column:
    old = F.col("before")[column]
    new = F.col("after")[column]
    if dtype != "double":
        return ~old.eqNullSafe(new)
    scale = F.greatest(F.lit(1.0), F.abs(old), F.abs(new))
    is_close = F.abs(old - new) / scale <= RELATIVE_TOLERANCE
    return ~old.eqNullSafe(new) & ~F.coalesce(is_close, F.lit(False))
