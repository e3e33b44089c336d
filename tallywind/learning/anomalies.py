"""Detect daily KPI anomalies and attribute them to segments.

Data quality checks only show that a value is well-formed. This module finds values that are valid
but unexpected. Each KPI is split into additive contributions, and the total and each contribution
are compared with their own history. Medians are used throughout, so one outlier neither masks the
next nor skews later baselines. Each series has one row per day, which bounds all window sizes.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywind.functions.money import twelfths_to_pounds, monthly_revenue_twelfths
from tallywind.functions.predicates import is_ever_active
from tallywind.operators.joins import lookup, union_all
from tallywind.operators.sweeps import active_totals, forward_fill
from tallywind.sources.scratch import materialize


@dataclass(frozen=True)
class BaselineConfig:
    """Settings for a KPI's baseline: the median of its values ``lags`` days ago, plus recent drift.

    ``min_noise`` is a noise floor that stops tiny changes in a low-variance series from scoring
    high. The KPI is ``base`` plus the sum of its contributions, and ``when_absent`` is the value of
    that sum on days with no rows.
    """

    lags: Sequence[int]
    min_noise: str
    base: float = 0.0
    when_absent: float | None = 0.0


KPI_BASELINES = {
    # Compare with the previous day; a few subscriptions starting or ending is never an anomaly.
    "mrr_gbp": BaselineConfig([1], min_noise="greatest(sqrt(abs(expected)), 100)"),
    # Compare with the same weekday in recent weeks; both count and median have Poisson-like noise.
    "dau": BaselineConfig(
        [7, 14, 21, 28], min_noise="sqrt(1.5 * greatest(expected, 9))"
    ),
    # Compare with the last four weeks; uptime is undefined on days without readings.
    "uptime_pct": BaselineConfig(
        range(1, 29), min_noise="0.002", base=1.0, when_absent=None
    ),
}

ANOMALY_THRESHOLD = 4.0
LOOKBACK_DAYS = 56
MIN_HISTORY_DAYS = 14
MIN_SHARE = 0.2

SERIES_KEYS = ["kpi", "dimension", "segment"]
TOTAL = "total"

# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349


def revenue_contributions(
    subscriptions: DataFrame, users: DataFrame, as_of: date
) -> DataFrame:
    """Return each day's MRR by plan and by country."""
    periods = subscriptions.filter(is_ever_active()).withColumn(
        "twelfths", monthly_revenue_twelfths()
    )
    with_country = lookup(
        periods, users.select("user_id", "country"), ["user_id"], "left"
    )
    intervals = with_country.withColumnsRenamed(
        {"start_date": "start", "end_date": "end"}
    )
    daily = active_totals(intervals, ["plan_id", "country"], ["twelfths"], F.lit(as_of))
    contributions = daily.withColumn("part", twelfths_to_pounds(F.col("twelfths")))
    return _aggregate_by_dimension(contributions, "mrr_gbp", ["plan_id", "country"])


def active_user_contributions(usage: DataFrame, users: DataFrame) -> DataFrame:
    """Return daily active users by signup channel and by country."""
    contributions = (
        usage.filter("user_id IS NOT NULL AND date_day IS NOT NULL")
        .join(users, "user_id", "left")
        .groupBy(F.col("date_day").alias("at"), "signup_channel", "country")
        .agg(F.count("*").cast("double").alias("part"))
    )
    return _aggregate_by_dimension(contributions, "dau", ["signup_channel", "country"])


def uptime_contributions(daily_uptime: DataFrame, assets: DataFrame) -> DataFrame:
    """Return daily fleet uptime lost by region and by asset type, as negative contributions."""
    contributions = (
        daily_uptime.join(assets, "asset_id", "left")
        .groupBy(F.col("date_day").alias("at"), "region", "asset_type")
        .agg(F.sum(F.col("uptime_pct") - 1).alias("lost"), F.count("*").alias("assets"))
        .withColumn(
            "part", F.col("lost") / F.sum("assets").over(Window.partitionBy("at"))
        )
    )
    return _aggregate_by_dimension(
        contributions, "uptime_pct", ["region", "asset_type"]
    )


def explain_anomalies(
    contributions: Iterable[DataFrame],
    as_of: date,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return one row per anomalous day before ``as_of`` and contributing segment.

    Scores are robust z-scores: the deviation from the expected value divided by the typical noise.
    A day is anomalous if the KPI's score reaches ``threshold``, or if a segment's score does and
    moves the KPI beyond its noise level, as when a storm hits one region. For each dimension, the
    result includes the segment that moved furthest in the KPI's direction and any other whose
    ``share`` of that movement is at least 20%. A segment that triggered the anomaly is also included.
    """
    scored = materialize(_score_series(union_all(contributions), as_of))
    base = _case_by_kpi(lambda config: F.lit(config.base))
    is_total = F.col("dimension") == TOTAL
    candidate_days = scored.filter(is_total & (F.abs("score") >= 1)).select(
        "kpi",
        "date_day",
        (base + F.col("part")).alias("value"),
        (base + F.col("expected")).alias("expected"),
        "score",
    )
    segments = scored.filter(~is_total).selectExpr(
        *SERIES_KEYS,
        "date_day",
        "part - coalesce(expected, 0) AS segment_change",
        "score AS segment_score",
    )
    direction = F.signum("score")
    aligned_change = F.greatest(F.col("segment_change") * direction, F.lit(0.0))
    dimension_window = Window.partitionBy("kpi", "date_day", "dimension")
    anomaly_score = F.greatest(F.abs("score"), F.col("segment_score") * direction)
    is_trigger_segment = (F.abs("score") < threshold) & (
        anomaly_score == F.col("evidence")
    )
    return (
        segments.join(candidate_days, ["kpi", "date_day"])
        .withColumn(
            "evidence", F.max(anomaly_score).over(Window.partitionBy("kpi", "date_day"))
        )
        .filter(F.col("evidence") >= threshold)
        .withColumn(
            "share",
            F.try_divide(aligned_change, F.sum(aligned_change).over(dimension_window)),
        )
        .withColumn(
            "place",
            F.row_number().over(
                dimension_window.orderBy(aligned_change.desc(), "segment")
            ),
        )
        .filter(
            (F.col("place") == 1) | (F.col("share") >= MIN_SHARE) | is_trigger_segment
        )
        .select(
            *candidate_days.columns,
            "dimension",
            "segment",
            "segment_change",
            "segment_score",
            "share",
        )
    )


def _aggregate_by_dimension(
    contributions: DataFrame, kpi: str, dimensions: list[str]
) -> DataFrame:
    return (
        contributions.withColumn(TOTAL, F.lit(TOTAL))
        .unpivot(["at", "part"], [TOTAL, *dimensions], "dimension", "segment")
        .groupBy(F.lit(kpi).alias("kpi"), "dimension", "segment", "at")
        .agg(F.sum("part").alias("part"))
    )


def _score_series(contributions: DataFrame, as_of: date) -> DataFrame:
    """Fill date gaps in each series and score every day against a baseline from earlier days."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("at")
    fill_value = F.when(F.col("dimension") != TOTAL, 0.0).otherwise(
        _case_by_kpi(lambda config: F.lit(config.when_absent))
    )
    max_lag = max(max(config.lags) for config in KPI_BASELINES.values())
    # Wrap values in a struct so collect_list keeps nulls and lag positions stay aligned.
    history = F.collect_list(F.struct("part")).over(
        series_window.rowsBetween(-max_lag, -1)
    )
    lagged_values = _case_by_kpi(
        lambda config: F.transform(
            F.lit(list(config.lags)), lambda lag: F.try_element_at("past", -lag).part
        )
    )
    residuals = F.collect_list(F.col("part") - F.col("usual")).over(
        series_window.rowsBetween(-LOOKBACK_DAYS, -1)
    )
    robust_stddev = (
        _quantile("misses", 0.75) - _quantile("misses", 0.25)
    ) / IQR_PER_STDDEV
    noise = F.greatest(
        robust_stddev, _case_by_kpi(lambda config: F.expr(config.min_noise))
    )
    score = (F.col("part") - F.col("expected")) / noise
    return (
        forward_fill(contributions, SERIES_KEYS, F.lit(as_of))
        .withColumn(
            "part", F.when(F.col("age") == 0, F.col("part")).otherwise(fill_value)
        )
        .withColumn("past", history)
        .withColumn("earlier", F.sort_array(F.array_compact(lagged_values)))
        .withColumn("usual", _quantile("earlier", 0.5))
        .withColumn("misses", F.sort_array(residuals))
        .withColumn(
            "expected", F.col("usual") + F.coalesce(_quantile("misses", 0.5), F.lit(0))
        )
        .withColumn("score", F.when(F.size("misses") >= MIN_HISTORY_DAYS, score))
        .selectExpr(*SERIES_KEYS, "at AS date_day", "part", "expected", "score")
    )


def _case_by_kpi(build_expr: Callable[[BaselineConfig], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kpi") == kpi, build_expr(config))
            for kpi, config in KPI_BASELINES.items()
        )
    )


def _quantile(sorted_col: str, quantile: float) -> Column:
    """Return a quantile of a sorted array column using midpoint interpolation, or null if empty."""
    position = f"(size({sorted_col}) - 1) * {quantile}"
    lower, upper = (
        f"get({sorted_col}, int({round_fn}({position})))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"({lower} + {upper}) / 2")
