"""Entry points for training and scoring on a directory of source feeds.

Models are saved in ``model_dir`` under the name documented by each function. With
``retrain=False``, a function scores with the saved model instead of training a new one.
"""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywind import defaults
from tallywind.fleet.queries import current_incidents
from tallywind.learning import (
    anomalies,
    causes,
    churn,
    conversion,
    failures,
    forecast,
    segments,
)
from tallywind.learning.classifier import ModelStore
from tallywind.sources.scratch import scratch_folder
from tallywind.sources.tables import write_table
from tallywind.warehouse.catalog import open_models
from tallywind.warehouse.queries import dim_asset, stg_events, stg_telemetry


def predict_churn(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    day: date = defaults.CHURN_SCORING_DAY,
    retrain: bool = True,
) -> DataFrame:
    """Predict 60-day churn probability for users paying on ``day``. Saves the ``churn`` model."""
    model_store = ModelStore(_model_path(spark, model_dir, "churn"), retrain)
    return churn.predict_churn(
        *_load_account_tables(spark, source_dir), day, model_store
    )


def predict_conversion(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    trained_before: date = defaults.CONVERSION_TRAINING_CUTOFF,
    scored_from: date = defaults.CONVERSION_SCORING_START,
    retrain: bool = True,
) -> DataFrame:
    """Predict 60-day conversion probability for recent signups. Saves the ``conversion`` model."""
    signup_features = conversion.build_signup_features(
        *_load_account_tables(spark, source_dir)
    )
    model_store = ModelStore(_model_path(spark, model_dir, "conversion"), retrain)
    return conversion.predict_conversion(
        signup_features, trained_before, scored_from, model_store
    )


def predict_asset_outage(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    cutoff: date = defaults.FLEET_TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict next-day outage probability per asset and day. Saves the ``outage`` model."""
    asset_day_features = failures.build_asset_day_features(
        stg_telemetry(spark, source_dir), dim_asset(spark, source_dir)
    )
    model_store = ModelStore(_model_path(spark, model_dir, "outage"), retrain)
    return failures.predict_asset_outage(asset_day_features, cutoff, model_store)


def classify_incident_cause(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    cutoff: date = defaults.FLEET_TRAINING_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Classify recent incidents and those without a valid cause. Saves the ``cause`` model."""
    incident_features = causes.build_incident_features(
        current_incidents(spark, source_dir),
        dim_asset(spark, source_dir),
        stg_telemetry(spark, source_dir),
    )
    model_store = ModelStore(_model_path(spark, model_dir, "cause"), retrain)
    return causes.classify_incident_cause(incident_features, cutoff, model_store)


def segment_users(
    spark: SparkSession, source_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each user to one of four behaviour segments. Saves the ``segment_profiles`` table."""
    assignments = segments.assign_segments(
        segments.build_usage_profiles(stg_events(spark, source_dir))
    )
    path = _model_path(spark, model_dir, "segment_profiles")
    write_table(segments.segment_profiles(assignments), path)
    return assignments.select("user_id", "event_count", "segment")


def forecast_dau(
    spark: SparkSession,
    source_dir: str,
    first_day: date = defaults.FORECAST_START,
    days: int = 28,
    half_life: float = forecast.HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast daily active users from all earlier events and include the actuals."""
    return forecast.forecast_dau(
        stg_events(spark, source_dir), first_day, days, half_life
    )


def explain_kpi_anomalies(
    spark: SparkSession,
    source_dir: str,
    as_of: date = defaults.AS_OF,
    threshold: float = anomalies.ANOMALY_THRESHOLD,
) -> DataFrame:
    """Detect daily anomalies in revenue, active users and uptime and attribute them to segments."""
    models = open_models(spark, source_dir)
    contributions = [
        anomalies.revenue_contributions(
            models["stg_subscriptions"], models["dim_user"], as_of
        ),
        anomalies.active_user_contributions(
            models["fct_usage_daily"], models["dim_user"]
        ),
        anomalies.uptime_contributions(
            models["fct_asset_uptime_daily"], models["dim_asset"]
        ),
    ]
    return anomalies.explain_anomalies(contributions, as_of, threshold)


def _load_account_tables(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    models = open_models(spark, source_dir)
    return models["dim_user"], models["stg_subscriptions"], models["fct_usage_daily"]


def _model_path(spark: SparkSession, model_dir: str | None, name: str) -> str:
    return posixpath.join(model_dir or scratch_folder(spark), name)
