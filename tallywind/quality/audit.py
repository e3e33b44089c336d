"""Count the failures of all of a table's checks in a single scan.

The table is aggregated over several grouping sets. One groups by the combination of failed row
checks, invalid values and foreign keys; each uniqueness check adds a grouping set for its key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywind.operators.checks import is_unlisted
from tallywind.operators.dealing import repartition_by_input_size
from tallywind.quality.rules import Check, KeyCheck, ParentCheck, RowCheck, ValueCheck


@dataclass(frozen=True)
class Audit:
    """A table's row count and the failure count of each of its checks."""

    row_count: int
    failures: Mapping[Check, int]

    @property
    def failed_checks(self) -> int:
        """The number of checks with at least one failure."""
        return sum(count > 0 for count in self.failures.values())

    def of(self, checks: Sequence[Check]) -> "Audit":
        """Return a copy of this audit restricted to ``checks``."""
        return Audit(self.row_count, {check: self.failures[check] for check in checks})


def audit(
    df: DataFrame, checks: Sequence[Check], parents: Mapping[str, DataFrame]
) -> Audit:
    """Run ``checks`` on ``df``. ``parents`` holds the tables referenced by foreign key checks."""
    checks_by_label = {
        f"check_{i}": check for i, check in enumerate(dict.fromkeys(checks))
    }
    key_checks = [
        check for check in checks_by_label.values() if isinstance(check, KeyCheck)
    ]
    key_columns = sorted({name for check in key_checks for name in check.key})
    key_sets = sorted({tuple(sorted(check.key)) for check in key_checks})

    def get_grouping_id(key: Sequence[str]) -> int:
        return sum(2**i for i, name in enumerate(key_columns) if name in key)

    violation_bits = []
    check_columns = {}
    parent_keys = {}
    failure_aggs = []
    n = F.col("n")
    for label, check in checks_by_label.items():
        if isinstance(check, RowCheck):
            bit = 1 << len(violation_bits)
            violation_bits.append(F.when(check.violated(), bit).otherwise(0))
            failure_aggs.append(F.sum(F.when(F.col("broken").bitwiseAND(bit) > 0, n)))
        elif isinstance(check, ValueCheck):
            check_columns[label] = F.when(
                is_unlisted(check.column, check.accepted), F.col(check.column)
            )
            failure_aggs.append(F.count_distinct(label))
        elif isinstance(check, ParentCheck):
            check_columns[label] = F.col(check.column)
            keys_df = (
                parents[check.parent]
                .select(F.col(check.column).alias(label))
                .distinct()
            )
            parent_keys[label] = keys_df.withColumn(f"{label}_known", F.lit(True))
            failure_aggs.append(
                F.sum(F.when(F.isnotnull(label) & F.isnull(f"{label}_known"), n))
            )
        else:
            grouping_id = get_grouping_id(check.key)
            is_failure = (F.col("key_set") == grouping_id) & (
                F.col("has_value") | (not check.nulls_pass)
            )
            failure_aggs.append(F.sum(F.when(is_failure, F.col("groups"))))
    check_columns["broken"] = sum(violation_bits, F.lit(0).cast("long"))

    def build_grouping_struct(key: Sequence[str]) -> Column:
        return F.struct(
            F.lit(get_grouping_id(key)).alias("key_set"),
            *(
                F.when(F.lit(name in key), F.col(name)).alias(name)
                for name in key_columns
            ),
            *(
                F.when(F.lit(not key), column).alias(label)
                for label, column in check_columns.items()
            ),
        )

    has_value = F.expr(
        " OR ".join(["false", *(f"{name} IS NOT NULL" for name in key_columns)])
    )
    # Groups that are only summed or ignored need not be co-located, so salt them by input partition.
    nulls_pass = all(check.nulls_pass for check in key_checks)
    is_salted = (F.col("key_set") == 0) | (~has_value & F.lit(nulls_pass))
    expanded_df = df.select(
        F.inline(F.array(*map(build_grouping_struct, [(), *key_sets])))
    )
    expanded_df = expanded_df.withColumn(
        "lane", F.when(is_salted, F.spark_partition_id())
    )
    group_columns = ["key_set", "lane", *key_columns, *check_columns]
    grouped_df = (
        (
            repartition_by_input_size(expanded_df, group_columns)
            if key_sets
            else expanded_df
        )
        .groupBy(*group_columns)
        .agg(F.count("*").alias("n"))
        .filter("key_set = 0 OR n > 1")
        .groupBy("key_set", has_value.alias("has_value"), *check_columns)
        .agg(F.sum(n).alias("n"), F.count("*").alias("groups"))
    )
    for label, keys_df in parent_keys.items():
        grouped_df = grouped_df.join(keys_df, label, "left")
    (counts,) = grouped_df.agg(
        F.sum(F.when(F.col("key_set") == 0, n)), *failure_aggs
    ).collect()
    row_count, *failure_counts = (count or 0 for count in counts)
    return Audit(
        row_count, dict(zip(checks_by_label.values(), failure_counts, strict=True))
    )
