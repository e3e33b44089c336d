"""Classify an incident's cause from its timing, its asset and the wind speed at its start."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.functions.predicates import has_plausible_wind
from tallywind.functions.times import seconds_to_hours, seconds_between, time_bucket
from tallywind.learning.classifier import ModelStore, build_feature_columns, one_hot
from tallywind.operators.joins import lookup
from tallywind.sources.scratch import materialize
from tallywind.vocabulary import ASSET_TYPES, CAUSES, SEVERITIES

WIND_BUCKET_WIDTH = timedelta(hours=6)

FEATURES = {
    **one_hot("asset_type", ASSET_TYPES),
    **one_hot("severity", SEVERITIES),
    "length": "log1p(hours)",
    "length_squared": "pow(log1p(hours) - log1p(5), 2)",
    "weekend": "weekday(start_ts) >= 5",
    "working_morning": "weekday(start_ts) < 5 AND hour(start_ts) BETWEEN 6 AND 11",
    "clock_sine": "sin(hour(start_ts) * pi() / 12)",
    "clock_cosine": "cos(hour(start_ts) * pi() / 12)",
    "wind": "mean_wind",
    "gale": "greatest(mean_wind - 14, 0)",
    "no_wind_reading": "mean_wind IS NULL",
}


def build_incident_features(
    incidents: DataFrame, assets: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Return each current incident's ``start_day``, features and ``recorded_cause`` if valid."""
    wind = (
        telemetry.filter(has_plausible_wind())
        .groupBy("asset_id", time_bucket("ts", WIND_BUCKET_WIDTH).alias("slot"))
        .agg(F.avg("wind_speed_ms").alias("mean_wind"))
    )
    bucketed = incidents.withColumns(
        {
            "slot": time_bucket("start_ts", WIND_BUCKET_WIDTH),
            "hours": F.abs(seconds_to_hours(seconds_between("start_ts", "end_ts"))),
        }
    )
    with_asset_type = lookup(
        bucketed, assets.select("asset_id", "asset_type"), ["asset_id"], "left"
    )
    return lookup(with_asset_type, wind, ["asset_id", "slot"], "left").select(
        "incident_id",
        F.to_date("start_ts").alias("start_day"),
        F.when(F.col("cause").isin(*CAUSES), F.col("cause")).alias("recorded_cause"),
        *build_feature_columns(FEATURES),
    )


def classify_incident_cause(
    incident_features: DataFrame, cutoff: date, model_store: ModelStore
) -> DataFrame:
    """Train on labelled incidents that start before ``cutoff`` and classify all others."""
    dataset = materialize(incident_features)
    is_training = (F.col("start_day") < cutoff) & F.isnotnull("recorded_cause")
    label = F.array_position(F.lit(list(CAUSES)), F.col("recorded_cause")) - 1
    train_df = dataset.filter(is_training).withColumn("label", label)
    model = model_store.obtain(train_df, FEATURES, "label", classes=len(CAUSES))
    cause = F.get(F.lit(list(CAUSES)), F.col("prediction").cast("int"))
    return model.transform(dataset.filter(~is_training)).select(
        "incident_id", cause.alias("predicted_cause"), "recorded_cause"
    )
