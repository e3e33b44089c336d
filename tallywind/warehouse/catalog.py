"""Catalog of warehouse models with their dependencies and data quality checks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallywind import vocabulary
from tallywind.defaults import AS_OF
from tallywind.quality.rules import (
    Check,
    accepted_values,
    ends_after_start,
    exists_in,
    in_range,
    non_negative,
    not_null,
    unique,
    unique_grain,
)
from tallywind.session import run_together
from tallywind.sources.feeds import read_feed, read_verified
from tallywind.sources.scratch import materialize
from tallywind.warehouse import dimensions, facts, marts, staging


@dataclass(frozen=True)
class Model:
    """A warehouse table, named after the function that computes it from its inputs.

    ``inputs`` lists feeds or upstream models. A ``row_wise`` model needs no shuffle, so it is
    cheaper to recompute than to materialize. A ``dated`` model also takes the ``as_of`` report date.
    """

    compute: Callable[..., DataFrame]
    inputs: Sequence[str]
    checks: Sequence[Check] = ()
    row_wise: bool = False
    dated: bool = False

    @property
    def name(self) -> str:
        """The model name, which is also its table name."""
        return self.compute.__name__

    @property
    def parents(self) -> list[str]:
        """The names of the direct upstream models. Empty for staging models."""
        return [name for name in self.inputs if name in MODELS]


_STAGING = [
    Model(
        staging.stg_users,
        ["users"],
        [
            *not_null("user_id", "created_at", "signup_channel"),
            unique("user_id"),
            accepted_values("signup_channel", vocabulary.SIGNUP_CHANNELS),
        ],
        row_wise=True,
    ),
    Model(
        staging.stg_subscriptions,
        ["subscriptions"],
        [
            *not_null("subscription_id", "user_id", "plan_id", "start_date"),
            unique("subscription_id"),
            accepted_values("plan_id", vocabulary.PLANS),
        ],
        row_wise=True,
    ),
    Model(
        staging.stg_events,
        ["events"],
        [
            *not_null("event_id", "user_id", "event_type", "event_ts"),
            unique("event_id"),
            accepted_values("event_type", vocabulary.EVENT_TYPES),
        ],
        row_wise=True,
    ),
    Model(
        staging.stg_assets,
        ["assets"],
        [
            *not_null("asset_id", "asset_type", "region", "capacity_kw"),
            unique("asset_id"),
            accepted_values("asset_type", vocabulary.ASSET_TYPES),
            accepted_values("region", vocabulary.REGIONS),
        ],
        row_wise=True,
    ),
    Model(
        staging.stg_telemetry,
        ["telemetry"],
        [
            *not_null("asset_id", "ts", "status"),
            accepted_values("status", vocabulary.STATUSES),
            exists_in("asset_id", "stg_assets"),
        ],
        row_wise=True,
    ),
    Model(
        staging.stg_incidents,
        ["incidents"],
        [
            *not_null(
                "incident_id", "asset_id", "start_ts", "end_ts", "severity", "cause"
            ),
            unique("incident_id"),
            accepted_values("severity", vocabulary.SEVERITIES),
            accepted_values("cause", vocabulary.CAUSES),
            exists_in("asset_id", "stg_assets"),
            ends_after_start("start_ts", "end_ts"),
        ],
        row_wise=True,
    ),
]

_DIMENSIONS_AND_FACTS = [
    Model(
        dimensions.dim_user,
        ["stg_users"],
        [*not_null("user_id", "created_at", "signup_channel"), unique("user_id")],
        row_wise=True,
    ),
    Model(
        dimensions.dim_asset,
        ["stg_assets"],
        [
            *not_null("asset_id", "asset_type", "region", "capacity_kw"),
            unique("asset_id"),
        ],
        row_wise=True,
    ),
    Model(
        facts.fct_asset_uptime_hourly,
        ["stg_telemetry"],
        [
            *not_null("asset_id", "ts", "is_up"),
            accepted_values("is_up", [0, 1]),
            exists_in("asset_id", "stg_assets"),
            unique_grain("asset_id", "ts"),
        ],
        row_wise=True,
    ),
    Model(
        facts.fct_incidents,
        ["stg_incidents"],
        [
            *not_null("incident_id", "asset_id", "start_ts", "end_ts"),
            *not_null("duration_hours", "severity", "cause"),
            unique("incident_id"),
            exists_in("asset_id", "dim_asset"),
            ends_after_start("start_ts", "end_ts"),
        ],
        row_wise=True,
    ),
    Model(
        facts.fct_usage_daily,
        ["stg_events"],
        [
            *not_null("user_id", "date_day", "event_count", "is_active"),
            accepted_values("is_active", [0, 1]),
            exists_in("user_id", "dim_user"),
            unique_grain("user_id", "date_day"),
        ],
    ),
    Model(
        facts.fct_mrr_daily,
        ["stg_subscriptions"],
        [
            *not_null("date_day", "mrr_gbp", "paying_users"),
            unique("date_day"),
            non_negative("mrr_gbp", "paying_users"),
        ],
        dated=True,
    ),
    Model(
        facts.fct_asset_uptime_daily,
        ["fct_asset_uptime_hourly"],
        [
            *not_null(
                "asset_id", "date_day", "uptime_pct", "downtime_hours", "total_hours"
            ),
            exists_in("asset_id", "dim_asset"),
            unique_grain("asset_id", "date_day"),
            in_range("uptime_pct"),
        ],
    ),
    Model(
        dimensions.dim_time_spine,
        ["fct_mrr_daily", "fct_usage_daily", "fct_asset_uptime_daily"],
    ),
]

_MTTR_MEASURES = (
    "mttr_hours",
    "incident_count",
    "fleet_assets",
    "incidents_per_100_assets",
)
REVENUE_MEASURES = (
    "avg_mrr_gbp",
    "end_of_month_mrr_gbp",
    "avg_paying_users",
    "end_of_month_paying_users",
)

_MARTS = [
    Model(
        marts.mart_uptime_region_daily,
        ["fct_asset_uptime_daily", "dim_asset"],
        [
            *not_null("date_day", "region", "asset_type"),
            *not_null("avg_uptime_pct", "downtime_hours", "total_hours", "n_assets"),
            in_range("avg_uptime_pct"),
        ],
    ),
    Model(
        marts.mart_worst_assets_daily,
        ["fct_asset_uptime_daily", "dim_asset"],
        [
            *not_null("date_day", "asset_id", "region", "asset_type"),
            *not_null("uptime_pct", "downtime_hours", "total_hours"),
            unique_grain("date_day", "asset_id"),
            in_range("uptime_pct"),
        ],
    ),
    Model(
        marts.mart_mttr_region_daily,
        ["fct_incidents", "dim_asset"],
        [
            *not_null("date_day", "region", "asset_type", *_MTTR_MEASURES),
            non_negative(*_MTTR_MEASURES),
        ],
    ),
    Model(
        marts.mart_retention_cohorts,
        ["dim_user", "fct_usage_daily"],
        [
            *not_null(
                "cohort_month", "cohort_size", "retained_d7_rate", "retained_d30_rate"
            ),
            in_range("retained_d7_rate", "retained_d30_rate"),
        ],
    ),
    Model(
        marts.mart_revenue_summary_monthly,
        ["fct_mrr_daily"],
        [
            *not_null("month_start", *REVENUE_MEASURES),
            unique("month_start"),
            non_negative(*REVENUE_MEASURES),
        ],
    ),
]

# Topologically sorted: each model comes after its dependencies.
MODELS = {model.name: model for model in (*_STAGING, *_DIMENSIONS_AND_FACTS, *_MARTS)}

# Daily facts that require a shuffle and are reused by several downstream models.
SHARED_FACTS = sorted(
    {
        name
        for model in MODELS.values()
        for name in model.parents
        if not MODELS[name].row_wise
    }
)


class Models(Mapping[str, DataFrame]):
    """Thread-safe mapping of model names to lazy DataFrames, each defined on first access."""

    def __init__(self, feed_reader: Callable[[str], DataFrame], as_of: date = AS_OF):
        """``feed_reader`` takes a feed name and returns its raw DataFrame."""
        self._read = feed_reader
        self._as_of = as_of
        self._frames: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in MODELS}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._frames:
                self._frames[name] = self.define(name)
            return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(MODELS)

    def __len__(self) -> int:
        return len(MODELS)

    def define(self, name: str) -> DataFrame:
        """Build a new DataFrame for the model from its current inputs."""
        model = MODELS[name]
        inputs = [
            self[dep] if dep in MODELS else self._read(dep) for dep in model.inputs
        ]
        return (
            model.compute(*inputs, self._as_of)
            if model.dated
            else model.compute(*inputs)
        )

    def use(self, name: str, df: DataFrame) -> None:
        """Replace the model's DataFrame with ``df``, typically a materialized copy."""
        with self._locks[name]:
            self._frames[name] = df

    def store_shared_facts(self, spark: SparkSession) -> None:
        """Materialize the shared daily facts to scratch storage so they are computed only once."""
        run_together(
            spark, lambda name: self.use(name, materialize(self[name])), SHARED_FACTS
        )


def open_models(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> Models:
    """Return a model registry over raw or landed feeds, without validating or persisting data."""
    return Models(partial(read_feed, spark, source_dir, arrival=False), as_of)


def open_verified_models(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> Models:
    """Like ``open_models``, but reads fail if any file lacks a column. Used by publishing jobs."""
    return Models(partial(read_verified, spark, source_dir, arrival=False), as_of)
