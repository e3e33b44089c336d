"""Funnel analysis of where new users drop off between signup and their first key action."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.operators.joins import fits_broadcast, lookup, union_all
from tallywind.sources.scratch import materialize
from tallywind.vocabulary import KEY_ACTIONS

# Funnel steps in order, mapped to the event types that complete them.
STEPS = {
    "logged_in": ("login",),
    "viewed_dashboard": ("view_dashboard",),
    "took_key_action": KEY_ACTIONS,
}
FUNNEL_WINDOW = timedelta(days=14)


def signup_funnel(
    users: DataFrame,
    events: DataFrame,
    steps: Mapping[str, Sequence[str]] = STEPS,
    window: timedelta = FUNNEL_WINDOW,
) -> DataFrame:
    """Count users who reach each step within ``window`` of signup, by signup month and channel.

    A step counts only if it occurs at or after the previous step. Events are scanned once, and
    the steps are evaluated on the small subset inside each user's window. The joins build a hash
    table of users and stream the events, so events are neither buffered nor sorted.
    """
    cohort_columns = ["cohort_month", "signup_channel"]
    signups = users.filter("created_at IS NOT NULL").select(
        "user_id",
        F.trunc("created_at", "month").alias("cohort_month"),
        "signup_channel",
        F.col("created_at").alias("since"),
    )
    event_ts = F.col("event_ts")
    previous_step_ts = F.col("since")
    funnel_events = events.filter(F.col("event_type").isin([*chain(*steps.values())]))
    events_in_window = materialize(
        _join_users(funnel_events, signups.select("user_id", "since"))
        .filter(
            (event_ts >= previous_step_ts)
            & (event_ts < previous_step_ts + F.lit(window))
        )
        .select("user_id", "event_type", "event_ts")
    )
    users_by_step = {"signups": signups}
    previous_step_users = signups
    for step, event_types in steps.items():
        step_events = events_in_window.filter(F.col("event_type").isin(*event_types))
        users_by_step[step] = previous_step_users = materialize(
            _join_users(step_events, previous_step_users)
            .filter(event_ts >= previous_step_ts)
            .groupBy("user_id", *cohort_columns)
            .agg(F.min(event_ts).alias("since"))
        )
    user_steps = union_all(
        df.withColumn("step", F.lit(step)) for step, df in users_by_step.items()
    )
    return user_steps.groupBy(*cohort_columns).agg(
        *(F.count_if(F.col("step") == step).alias(step) for step in users_by_step)
    )


def _join_users(events: DataFrame, users: DataFrame) -> DataFrame:
    build_side = users if fits_broadcast(users) else users.hint("shuffle_hash")
    return lookup(events, build_side, ["user_id"])
