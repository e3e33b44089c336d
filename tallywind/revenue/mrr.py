"""Monthly recurring revenue (MRR) by segment, movement and cohort. All inputs are staging tables.

Reports cover only complete days or months before ``as_of``. A user's MRR for a month is the total
across their paid periods that are active on its last day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywind.functions.money import twelfths_to_pounds, monthly_revenue_twelfths
from tallywind.functions.times import month_from_number, month_number
from tallywind.operators.joins import lookup, union_all
from tallywind.operators.sweeps import (
    accumulate,
    active_totals,
    net_changes,
    forward_fill,
    running_total,
)
from tallywind.revenue.customers import paid_periods
from tallywind.warehouse.facts import revenue_by_day


def mrr_by_segment_daily(
    subscriptions: DataFrame, users: DataFrame, as_of: date
) -> DataFrame:
    """Compute daily MRR and paying users by plan and country. Users on two plans count in both."""
    paid = subscriptions.filter(monthly_revenue_twelfths() > 0)
    with_country = lookup(paid, users.select("user_id", "country"), ["user_id"], "left")
    return revenue_by_day(with_country, ["plan_id", "country"], F.lit(as_of))


def month_end_spans(periods: DataFrame, as_of: date) -> DataFrame:
    """Add ``[start, end)``, the range of month numbers in which a period is active at month end.

    A period is active at month end if and only if it starts in or before that month and ends in a
    later one. Spans are clipped at the month of ``as_of``, and empty spans are dropped.
    """
    end_month = F.least(month_number("end_date"), month_number(F.lit(as_of)))
    spans = periods.withColumns({"start": month_number("start_date"), "end": end_month})
    return spans.filter("start < end")


def user_mrr_changes(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return each user's MRR changes by month (``at``), with ``before`` and ``after`` in twelfths.

    ``cohort`` is the user's first month with revenue and ``base`` is their MRR in that month.
    Unchanged months are omitted, so the result is far smaller than one row per user per month.
    """
    spans = month_end_spans(paid_periods(subscriptions), as_of)
    mrr_delta = F.col("twelfths")
    changes = net_changes(spans, ["user_id"], ["twelfths"]).filter(
        (mrr_delta != 0) & (F.col("at") < month_number(F.lit(as_of)))
    )
    mrr_after = running_total(mrr_delta, ["user_id"])
    window = Window.partitionBy("user_id").orderBy("at")
    return changes.select(
        "at",
        (mrr_after - mrr_delta).alias("before"),
        mrr_after.alias("after"),
        F.first("at").over(window).alias("cohort"),
        F.first(mrr_delta).over(window).alias("base"),
    )


def mrr_movements_monthly(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Build the monthly bridge from opening to closing MRR, including months with no movement.

    Closing = opening + new + reactivated + expansion - contraction - churned.
    """
    movement_conditions = {
        "new_gbp": "at = cohort",
        "reactivated_gbp": "at > cohort AND before = 0",
        "expansion_gbp": "before > 0 AND after > before",
        "contraction_gbp": "after > 0 AND after < before",
        "churned_gbp": "after = 0",
    }
    mrr_delta = F.col("after") - F.col("before")
    monthly_movements = (
        user_mrr_changes(subscriptions, as_of)
        .groupBy("at")
        .agg(
            F.sum(mrr_delta).alias("change"),
            *(
                F.sum(F.when(F.expr(condition), F.abs(mrr_delta)).otherwise(0)).alias(
                    name
                )
                for name, condition in movement_conditions.items()
            ),
        )
        .withColumn("closing", running_total("change", []))
    )
    has_movement = (F.col("age") == 0).cast("int")
    closing_mrr = F.col("closing")
    return forward_fill(monthly_movements, [], month_number(F.lit(as_of))).select(
        month_from_number("at").alias("month_start"),
        twelfths_to_pounds(closing_mrr - F.col("change") * has_movement).alias(
            "opening_gbp"
        ),
        *(
            twelfths_to_pounds(F.col(name) * has_movement).alias(name)
            for name in movement_conditions
        ),
        twelfths_to_pounds(closing_mrr).alias("closing_gbp"),
    )


def revenue_retention_cohorts(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute net and gross revenue retention by first paid month, for every month since.

    Gross retention caps each user at their first month's MRR, so expansion cannot offset losses.
    """
    delta_exprs = {
        "cohort_users": "int(at = cohort)",
        "cohort_base": "if(at = cohort, base, 0)",
        "paying_users": "int(after > 0) - int(before > 0)",
        "net": "after - before",
        "gross": "least(after, base) - least(before, base)",
    }
    cohort_deltas = (
        user_mrr_changes(subscriptions, as_of)
        .groupBy("cohort", "at")
        .agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in delta_exprs.items()))
    )
    totals = accumulate(
        cohort_deltas, ["cohort"], list(delta_exprs), month_number(F.lit(as_of))
    )
    return totals.withColumn("cohort_month", month_from_number("cohort")).selectExpr(
        "cohort_month",
        "at - cohort AS months_since",
        "cohort_users",
        "paying_users",
        "net / cohort_base AS net_retention",
        "gross / cohort_base AS gross_retention",
    )


def lifetime_value_by_channel(
    users: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute cumulative revenue per signup by signup month, channel and months since signup.

    Compare with acquisition cost to find a channel's payback period. Users who never pay are
    included in the average. Revenue from before a user's signup month is excluded.
    """
    keys = ["cohort", "signup_channel"]
    user_cohorts = users.filter("created_at IS NOT NULL").select(
        "user_id", month_number("created_at").alias("cohort"), "signup_channel"
    )
    revenue_spans = (
        month_end_spans(
            lookup(paid_periods(subscriptions), user_cohorts, ["user_id"]), as_of
        )
        .selectExpr(*keys, "greatest(start, cohort) AS start", "end", "twelfths")
        .filter("start < end")
    )
    signup_spans = user_cohorts.selectExpr(*keys, "cohort AS start", "1 AS signups")
    spans = union_all([revenue_spans, signup_spans])
    end_month = month_number(F.lit(as_of))
    cumulative_revenue = twelfths_to_pounds(running_total("twelfths", keys))
    return active_totals(spans, keys, ["twelfths", "signups"], end_month).select(
        month_from_number("cohort").alias("cohort_month"),
        "signup_channel",
        (F.col("at") - F.col("cohort")).alias("months_since"),
        "signups",
        twelfths_to_pounds(F.col("twelfths")).alias("mrr_gbp"),
        (cumulative_revenue / F.col("signups")).alias("value_per_signup_gbp"),
    )
