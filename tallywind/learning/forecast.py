"""Forecast daily active users with a linear trend and multiplicative weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywind.functions.times import timestamp_literal
from tallywind.operators.sweeps import forward_fill

HALF_LIFE_DAYS = 42


def forecast_dau(
    events: DataFrame,
    first_day: date,
    days: int = 28,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return forecast and actual daily active users for ``days`` days from ``first_day``.

    The model is fitted on all history since the first activity. Because trends change, weights decay
    exponentially, halving every ``half_life`` days. The fit runs on one row per day.
    """
    observed = (
        events.filter(
            F.col("event_ts") < timestamp_literal(first_day + timedelta(days=days))
        )
        .select(F.datediff("event_ts", F.lit(first_day)).alias("at"), "user_id")
        # Add a placeholder row so the forecast days exist even if there are no earlier events.
        .union(events.sparkSession.sql("SELECT 0, NULL"))
        .groupBy("at")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    series = forward_fill(observed, [], F.lit(days)).selectExpr(
        "at", "if(age = 0, users, 0) AS actual_dau"
    )

    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.pmod("at", F.lit(7)))
    day_offset = F.col("at").cast("double")
    actual = F.col("actual_dau")
    level = F.col("level")

    def weighted_mean(value: Column, window: WindowSpec = global_window) -> Column:
        return F.try_divide(
            F.sum(F.col("weight") * value).over(window), F.sum("weight").over(window)
        )

    is_training = (F.sum(actual).over(Window.orderBy("at")) > 0) & (day_offset < 0)
    centred = F.col("centred")
    slope = F.when(
        weighted_mean(centred**2) > 1e-9,
        weighted_mean(centred * level) / weighted_mean(centred**2),
    ).otherwise(0)
    seasonality = F.coalesce(
        F.try_divide(weighted_mean(actual, weekday_window), weighted_mean(actual)),
        F.lit(1.0),
    )
    forecast = F.greatest(
        (weighted_mean(level) + slope * centred) * F.col("rhythm"), F.lit(0.0)
    )
    return (
        series.withColumn(
            "weight", F.when(is_training, F.pow(2, day_offset / half_life))
        )
        .withColumn("rhythm", seasonality)
        .withColumn("level", F.try_divide(actual, "rhythm"))
        .withColumn("weight", F.when(level.isNotNull(), F.col("weight")))
        .withColumn("centred", day_offset - weighted_mean(day_offset))
        .withColumn("forecast_dau", forecast)
        .filter("at >= 0")
        .select(
            F.date_add(F.lit(first_day), "at").alias("date_day"),
            "forecast_dau",
            "actual_dau",
        )
    )
