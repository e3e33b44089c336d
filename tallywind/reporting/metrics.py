"""Metrics layer: each business metric is defined once and can be queried at any time grain."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywind.functions.times import explode_periods
from tallywind.operators.joins import union_all


@dataclass(frozen=True)
class Metric:
    """An ``aggregate`` of a ``column`` in a daily fact table, filtered by ``condition``.

    ``slices`` maps the entities and dimensions that the metric can be grouped by to their columns.
    """

    description: str
    fact: str
    aggregate: Callable[[str], Column]
    column: str
    slices: Mapping[str, str]
    condition: str = "true"


METRICS = {
    "mrr_gbp": Metric(
        "Sum of the daily snapshots of recurring revenue. A month adds about thirty of them; "
        "for a month's own revenue see mart_revenue_summary_monthly.",
        fact="fct_mrr_daily",
        aggregate=F.sum,
        column="mrr_gbp",
        slices={"revenue_day": "date_day"},
    ),
    "dau": Metric(
        "Distinct users active in the period: by week or month a total, not a mean of days.",
        fact="fct_usage_daily",
        aggregate=F.count_distinct,
        column="user_id",
        slices={"user": "user_id", "is_active": "is_active"},
        condition="is_active = 1",
    ),
    "uptime_pct": Metric(
        "Mean uptime from 0 to 1, in which every day of every asset weighs the same.",
        fact="fct_asset_uptime_daily",
        aggregate=F.avg,
        column="uptime_pct",
        slices={"asset": "asset_id"},
    ),
}


def query_metrics(
    facts: Mapping[str, DataFrame],
    metrics: Sequence[str],
    grain: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one column per metric, grouped by ``metric_time``, the start date of each period."""
    return metrics_at_grains(facts, metrics, [grain], by).drop("grain")


def metrics_at_grains(
    facts: Mapping[str, DataFrame],
    metrics: Sequence[str],
    grains: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate metrics by ``grain``, ``metric_time`` and dimension, reading each fact table once.

    Empty periods are not filled in, and a metric is null where its fact table has no rows.
    Raises ``ValueError`` for an unknown metric or grain, or a dimension not shared by all metrics.
    """
    metrics, grains, by = (
        tuple(dict.fromkeys(names)) for names in (metrics, grains, by)
    )
    if not metrics or not grains:
        raise ValueError("name at least one metric and one grain")
    for name in metrics:
        _validate_dimensions(name, by)
    periods_expr = explode_periods("date_day", grains)
    keys = ["grain", "metric_time", *(METRICS[metrics[0]].slices[dim] for dim in by)]
    unioned = union_all(
        _aggregate_metric(facts, name, periods_expr, keys, len(grains))
        for name in metrics
    )
    if len(metrics) == 1:
        return unioned
    # Grouping the union is equivalent to a null-safe full outer join of the metrics.
    return unioned.groupBy(*keys).agg(*(F.max(name).alias(name) for name in metrics))


def _aggregate_metric(
    facts: Mapping[str, DataFrame],
    name: str,
    periods_expr: Column,
    keys: list[str],
    n_grains: int,
) -> DataFrame:
    metric = METRICS[name]
    df = facts[metric.fact].filter(metric.condition)
    agg_func = metric.aggregate
    if agg_func is F.count_distinct and n_grains > 1:
        # Counting only each value's first occurrence in a period shuffles the daily rows once,
        # whereas a distinct count would shuffle them once per grain.
        window = Window.partitionBy(metric.column, *keys[2:]).orderBy("date_day")
        df = df.withColumn("previous", F.lag("date_day").over(window)).select(
            "*", periods_expr
        )
        df = df.filter("previous IS NULL OR previous < metric_time")
        agg_func = F.count
    else:
        df = df.select("*", periods_expr)
    return df.groupBy(*keys).agg(agg_func(metric.column).alias(name))


def _validate_dimensions(name: str, by: Sequence[str]) -> None:
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}; choose from {', '.join(METRICS)}")
    allowed = METRICS[name].slices
    for dim in by:
        if dim not in allowed:
            raise ValueError(
                f"{name} cannot be sliced by {dim!r}, only by {', '.join(allowed)}"
            )
