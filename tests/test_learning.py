"""Tests for the ML models: holdout accuracy, no data leakage and a valid prediction for every row."""

import random
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallywind import plain_sql
from tallywind.learning import queries
from tallywind.learning.segments import SHARE_COLUMNS, build_usage_profiles
from tallywind.vocabulary import CAUSES
from tallywind.warehouse.catalog import open_models
from tests.feeds import at, write_feeds
from tests.support import (
    assert_tables_equal,
    connect_duckdb,
    started,
    collect_sorted_rows,
)

CLASSIFIERS = [
    queries.predict_churn,
    queries.predict_conversion,
    queries.predict_asset_outage,
    queries.classify_incident_cause,
]
ML_QUERIES = [*CLASSIFIERS, queries.segment_users, queries.forecast_dau]
PREDICTION_COLUMNS = {"score", "predicted_cause", "segment", "forecast_dau"}

# For each ML query, the reference SQL that returns every column except the prediction.
OUTCOME_SQL_BY_QUERY = {
    queries.predict_churn: "churn_outcomes",
    queries.predict_conversion: "conversion_outcomes",
    queries.predict_asset_outage: "next_day_outcomes",
    queries.classify_incident_cause: "incidents_to_classify",
    queries.segment_users: "profiled_users",
    queries.forecast_dau: "actual_dau",
}


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def results(spark, sample_dir, odd_dir, empty_dir, model_dir):
    def run_query(query, source_dir):
        save_model = query is not queries.forecast_dau and source_dir == sample_dir
        return query(
            spark, source_dir, **({"model_dir": str(model_dir)} if save_model else {})
        ).toArrow()

    source_dirs = [sample_dir, odd_dir, empty_dir]
    jobs = {
        (query, path): partial(run_query, query, path)
        for path in source_dirs
        for query in ML_QUERIES
    }
    with started(jobs) as futures:
        yield lambda query, source_dir=sample_dir: futures[query, source_dir].result()


def compute_roc_auc(scores, labels):
    positive_ranks = scores.rank()[labels == 1]
    num_positives = labels.sum()
    return (positive_ranks.mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@pytest.mark.parametrize("learner", ML_QUERIES)
@pytest.mark.parametrize("feeds", ["sample_dir", "odd_dir", "empty_dir"])
def test_every_row_has_valid_prediction_and_correct_label(
    request, results, learner, feeds
):
    source_dir = request.getfixturevalue(feeds)
    table = results(learner, source_dir)
    (prediction_col,) = PREDICTION_COLUMNS.intersection(table.column_names)
    expected = (
        connect_duckdb(source_dir)
        .sql(plain_sql.build_statement(OUTCOME_SQL_BY_QUERY[learner]))
        .to_arrow_table()
    )
    assert collect_sorted_rows(
        table.drop_columns(prediction_col)
    ) == collect_sorted_rows(expected)
    validators = {
        "score": lambda value: 0 <= value <= 1,
        "predicted_cause": CAUSES.__contains__,
        "segment": range(4).__contains__,
        "forecast_dau": lambda value: 0 <= value < np.inf,
    }
    assert all(map(validators[prediction_col], table[prediction_col].to_pylist()))


def test_churn_scores_meet_auc_threshold_and_are_calibrated(results):
    predictions = results(queries.predict_churn).to_pandas()
    assert compute_roc_auc(predictions.score, predictions.churned) >= 0.65
    assert predictions.score.mean() == pytest.approx(
        predictions.churned.mean(), abs=0.05
    )


def test_conversion_scores_meet_auc_threshold(results, sample_dir):
    users = pq.read_table(f"{sample_dir}/raw_users.parquet").to_pandas()
    predictions = results(queries.predict_conversion).to_pandas().merge(users)
    mature_users = predictions[predictions.created_at < "2025-12-01"]
    assert compute_roc_auc(mature_users.score, mature_users.converted) >= 0.68


def test_outage_scores_meet_auc_threshold(results):
    predictions = results(queries.predict_asset_outage).to_pandas().dropna()
    assert compute_roc_auc(predictions.score, predictions.down_next_day) >= 0.66


def test_cause_classifier_beats_majority_class_baseline(results):
    predictions = results(queries.classify_incident_cause).to_pandas().dropna()
    baseline_accuracy = predictions.recorded_cause.value_counts(normalize=True).max()
    assert (
        predictions.predicted_cause == predictions.recorded_cause
    ).mean() >= baseline_accuracy + 0.2


def test_segments_are_compact_and_profiles_are_saved(
    spark, results, sample_dir, model_dir
):
    profiles = (
        build_usage_profiles(open_models(spark, sample_dir)["stg_events"])
        .toArrow()
        .to_pandas()
    )
    users = results(queries.segment_users).to_pandas().merge(profiles)
    points = users[SHARE_COLUMNS].to_numpy()
    centroids = users.groupby("segment")[SHARE_COLUMNS].mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 4
    assert (
        distances[users.index, users.segment].sum()
        <= ((points - points.mean(0)) ** 2).sum() / 2
    )
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95
    saved_profiles = (
        pq.read_table(model_dir / "segment_profiles").sort_by("segment").to_pandas()
    )
    assert saved_profiles[SHARE_COLUMNS].to_numpy() == pytest.approx(centroids)


@pytest.mark.parametrize("types", [["login"], ["login", "login", "create_alert"]])
def test_one_segment_per_distinct_profile_when_fewer_than_k(spark, tmp_path, types):
    events = [
        ("E", f"U{n}", event_type, None, at("2026-01-01"))
        for n, event_type in enumerate(types)
    ]
    assignments_df = queries.segment_users(
        spark, write_feeds(tmp_path, {"events": events})
    )
    segments = [segment for _, _, segment in collect_sorted_rows(assignments_df)]
    assert (
        len(set(zip(types, segments, strict=True)))
        == len(set(segments))
        == len(set(types))
    )


def test_dau_forecast_error_is_within_tolerance(results):
    forecast = results(queries.forecast_dau).to_pandas()
    assert (
        forecast.forecast_dau - forecast.actual_dau
    ).abs().sum() <= 0.15 * forecast.actual_dau.sum()


@pytest.mark.parametrize("learner", CLASSIFIERS)
def test_saved_model_scores_without_retraining(
    spark, results, sample_dir, model_dir, learner
):
    expected = results(learner)
    scored_df = learner(spark, sample_dir, str(model_dir), retrain=False)
    assert_tables_equal(scored_df.toArrow(), expected)
    assert not (model_dir / "_replaced").exists()


@pytest.mark.parametrize(
    ("learner", "other_future"),
    [
        (
            queries.predict_churn,
            {
                "raw_events": "FROM raw_events WHERE event_ts < '2025-12-02'",
                "raw_users": "FROM raw_users WHERE created_at < '2025-12-02'",
                "raw_subscriptions": """
                    SELECT * REPLACE (if(end_date < '2025-12-02', end_date, NULL) AS end_date)
                    FROM raw_subscriptions WHERE start_date < '2025-12-02'""",
            },
        ),
        (
            queries.predict_conversion,
            {
                "raw_events": """SELECT e.* FROM raw_events e JOIN raw_users USING (user_id)
                    WHERE event_ts::DATE - created_at::DATE BETWEEN 0 AND 6""",
                "raw_subscriptions": """SELECT s.* FROM raw_subscriptions s
                    JOIN raw_users USING (user_id) WHERE created_at < '2025-06-01'""",
            },
        ),
        (
            queries.predict_asset_outage,
            {"raw_telemetry": "FROM raw_telemetry WHERE ts < '2026-01-11'"},
        ),
        (
            queries.classify_incident_cause,
            {
                "raw_incidents": """SELECT * REPLACE (if(start_ts < '2026-01-10', cause, NULL)
                    AS cause) FROM raw_incidents"""
            },
        ),
        (
            queries.forecast_dau,
            {"raw_events": "FROM raw_events WHERE event_ts < '2026-01-04'"},
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, results, sample_dir, tmp_path, learner, other_future
):
    for path in Path(sample_dir).glob("raw_*.parquet"):
        relation = connect_duckdb(sample_dir).sql(
            other_future.get(path.stem, f"FROM {path.stem}")
        )
        pq.write_table(relation.to_arrow_table(), tmp_path / path.name)
    original = results(learner).to_pandas()
    without_future = learner(spark, str(tmp_path)).toArrow()
    join_keys = [name for name in original if name.endswith(("_id", "date_day"))]
    (prediction_col,) = PREDICTION_COLUMNS.intersection(original)
    joined = without_future.to_pandas().merge(original, on=join_keys)
    assert len(joined) == len(without_future) > 0
    assert list(joined[f"{prediction_col}_x"]) == pytest.approx(
        list(joined[f"{prediction_col}_y"]), abs=1e-9
    )


def test_injected_anomalies_are_detected_and_attributed_to_segments(spark, tmp_path):
    rng = random.Random(5)
    days = [at("2025-10-24") + timedelta(days=n) for n in range(100)]
    blackout_day = at("2026-01-07")
    storm_day = at("2026-01-14")
    cancellation_day = at("2026-01-21")
    users = [
        (f"U{n}", days[0], ["gb", "dk"][n % 2], ["organic", "partner", "direct"][n % 3])
        for n in range(300)
    ]
    feeds = {
        "users": users,
        "subscriptions": [
            (
                (user, user, "pro", days[0], cancellation_day, "monthly", 50)
                if channel == "partner"
                else (user, user, "basic", rng.choice(days), None, "monthly", 20)
            )
            for user, _, _, channel in users
        ],
        "events": [
            ("E", user, "login", day, day)
            for day in days
            for user, _, country, _ in users
            if rng.random() < (0.8 if day.weekday() < 5 else 0.3)
            and (day, country) != (blackout_day, "dk")
        ],
        "assets": [
            (f"A{n}", "turbine", ["channel", "atlantic"][n % 2], None, 1)
            for n in range(8)
        ],
        "telemetry": [
            (f"A{n}", day, "down" if day == storm_day and n % 2 else "up", None, day)
            for day in days
            for n in range(8)
        ],
    }
    anomalies_df = queries.explain_kpi_anomalies(spark, write_feeds(tmp_path, feeds))
    assert collect_sorted_rows(anomalies_df.select("kpi", "date_day").distinct()) == [
        ("dau", date(2026, 1, 7)),
        ("mrr_gbp", date(2026, 1, 21)),
        ("uptime_pct", date(2026, 1, 14)),
    ]
    assert collect_sorted_rows(
        anomalies_df.where("share > 0.9 AND score < 0").select("kpi", "segment")
    ) == [
        ("dau", "DK"),
        ("mrr_gbp", "pro"),
        ("uptime_pct", "atlantic"),
        ("uptime_pct", "turbine"),
    ]


@pytest.mark.parametrize("feeds", ["sample_dir", "odd_dir", "empty_dir"])
def test_flagged_days_meet_overall_or_segment_score_threshold(
    request, strict_spark, feeds
):
    anomalies_df = queries.explain_kpi_anomalies(
        strict_spark, request.getfixturevalue(feeds)
    )
    for _, group in anomalies_df.toArrow().to_pandas().groupby(["kpi", "date_day"]):
        (score,) = set(group.score)
        assert abs(score) >= 4 or (
            abs(score) >= 1 and max(group.segment_score * np.sign(score)) >= 4
        )
