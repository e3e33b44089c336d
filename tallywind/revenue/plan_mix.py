"""Project the plan mix from historical month-to-month plan transitions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywind.functions.times import month_number
from tallywind.operators.markov import project_population
from tallywind.operators.versions import greatest_per_key
from tallywind.revenue.mrr import month_end_spans
from tallywind.sources.scratch import materialize

NO_PLAN = "none"


def monthly_moves(users: DataFrame, subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Count monthly user transitions (``n``) from each ``state`` to each ``next_state``.

    A user's month-end state is the plan of their most recently started active period. Users
    are observed from their signup month; in the last observed month ``next_state`` is null.
    """
    active_months = month_end_spans(subscriptions, as_of).select(
        "user_id",
        F.explode(F.sequence("start", F.col("end") - 1)).alias("month"),
        "start_date",
        "subscription_id",
        "plan_id",
    )
    # Each user's map is bounded to one entry per month.
    user_plans = (
        greatest_per_key(
            active_months, ["user_id", "month"], ["start_date", "subscription_id"]
        )
        .groupBy("user_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "plan_id"))).alias(
                "plan_in"
            )
        )
    )
    signup_month = month_number("created_at")
    last_month = month_number(F.lit(as_of)) - 1
    user_months = (
        users.filter(signup_month <= last_month)
        .join(user_plans, "user_id", "left")
        .select(
            "plan_in", F.explode(F.sequence(signup_month, last_month)).alias("month")
        )
    )
    month = F.col("month")
    state, next_state = (
        F.coalesce(F.try_element_at("plan_in", key), F.lit(NO_PLAN))
        for key in (month, month + 1)
    )
    return user_months.groupBy(
        state.alias("state"), F.when(month < last_month, next_state).alias("next_state")
    ).agg(F.count("*").alias("n"))


def plan_mix_projection(
    users: DataFrame, subscriptions: DataFrame, as_of: date, months: int = 24
) -> DataFrame:
    """Project expected users per state and future month using a Markov chain of past transitions.

    States with no observed outgoing transitions are treated as absorbing.
    """
    transitions = materialize(monthly_moves(users, subscriptions, as_of))
    current_users = F.sum(F.when(F.isnull("next_state"), F.col("n")).otherwise(0))
    population = transitions.groupBy("state").agg(current_users.alias("size"))
    outgoing_count = F.sum(F.when(F.isnotnull("next_state"), F.col("n")))
    transition_probs = (
        transitions.withColumn(
            "followed", outgoing_count.over(Window.partitionBy("state"))
        )
        .filter("next_state IS NOT NULL OR followed IS NULL")
        .selectExpr(
            "state",
            "coalesce(next_state, state) AS next_state",
            "coalesce(n / followed, 1) AS chance",
        )
    )
    return project_population(population, transition_probs, months).toDF(
        "months_ahead", "state", "expected_users"
    )
