"""Predict next-day asset outages from recent telemetry."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywind.functions.predicates import has_plausible_wind, is_down
from tallywind.learning.classifier import (
    ModelStore,
    build_feature_columns,
    one_hot,
    with_score,
)
from tallywind.sources.scratch import materialize
from tallywind.vocabulary import ASSET_TYPES

FEATURES = {
    **one_hot("asset_type", ASSET_TYPES),
    "ends_day_down": "last_down = last_reading",
    "down_today": "down",
    "down_last_week": "recent_rate",
    # Smooth with a prior of one outage day in five to avoid extreme rates for new assets.
    "down_ever": "(down_days + 1) / (days + 5)",
    "wind": "mean_wind",
    "no_wind_reading": "mean_wind IS NULL",
    "weekend_tomorrow": "weekday(date_day + 1) >= 5",
}


def build_asset_day_features(telemetry: DataFrame, assets: DataFrame) -> DataFrame:
    """Build features and the ``down_next_day`` label per registered asset and day with readings.

    Features only use data up to and including that day. The label is null if the next day has no
    readings.
    """
    daily = telemetry.groupBy("asset_id", F.to_date("ts").alias("date_day")).agg(
        F.bool_or(is_down()).cast("int").alias("down"),
        F.max("ts").alias("last_reading"),
        F.max(F.when(is_down(), F.col("ts"))).alias("last_down"),
        F.avg(F.when(has_plausible_wind(), F.col("wind_speed_ms"))).alias("mean_wind"),
    )
    asset_window = Window.partitionBy("asset_id").orderBy("day_number")
    history = daily.withColumn("day_number", F.unix_date("date_day")).withColumns(
        {
            "recent_rate": F.avg("down").over(asset_window.rangeBetween(-6, 0)),
            "down_days": F.sum("down").over(asset_window),
            "days": F.count("*").over(asset_window),
            "down_next_day": F.max("down").over(asset_window.rangeBetween(1, 1)),
        }
    )
    return history.join(assets, "asset_id").select(
        "asset_id", "date_day", "down_next_day", *build_feature_columns(FEATURES)
    )


def predict_asset_outage(
    asset_day_features: DataFrame, cutoff: date, model_store: ModelStore
) -> DataFrame:
    """Train on asset-days whose label is known before ``cutoff`` and score days from then on."""
    dataset = materialize(asset_day_features)
    day = F.col("date_day")
    train_df = dataset.filter((day + 1 < cutoff) & F.isnotnull("down_next_day"))
    scored = with_score(
        model_store.obtain(train_df, FEATURES, "down_next_day"),
        dataset.filter(day >= cutoff),
    )
    return scored.select("asset_id", "date_day", "score", "down_next_day")
