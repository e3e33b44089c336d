"""Apply plan change requests to the subscription history.

A request closes one period on its change date and opens another. Requests may be redelivered; rows
with the same ``new_subscription_id`` are exact duplicates. Periods and requests are staging tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.functions.predicates import first_matching_reason
from tallywind.operators.chains import resolve_roots
from tallywind.operators.joins import lookup, union_all
from tallywind.operators.versions import least_per_key
from tallywind.sources.scratch import materialize

OLD = "old_subscription_id"
NEW = "new_subscription_id"


def attach_plan_prices(
    periods: DataFrame, prices: DataFrame, prefix: str = ""
) -> DataFrame:
    """Add ``billing_period`` and ``price_gbp`` from the price list; null for unlisted plans."""
    list_prices = prices.select(
        "plan_id",
        F.col("billing_period").alias(f"{prefix}billing_period"),
        F.col("price_gbp").cast("int").alias(f"{prefix}price_gbp"),
    )
    return lookup(periods, list_prices, ["plan_id"], "left")


def price_discounts(subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the billed price, list price and discount for each subscription period."""
    return attach_plan_prices(subscriptions, prices, prefix="list_").select(
        "subscription_id",
        "plan_id",
        "price_gbp",
        "list_billing_period",
        "list_price_gbp",
        (F.col("list_price_gbp").cast("long") - F.col("price_gbp")).alias(
            "discount_gbp"
        ),
    )


def select_earliest_changes(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the earliest dated request not yet in the history for each old subscription.

    Ties on change date are broken by the lowest new subscription ID.
    """
    requests = changes.filter("change_date IS NOT NULL").distinct()
    pending_requests = requests.join(_ids(subscriptions, NEW), NEW, "left_anti")
    return least_per_key(pending_requests, [OLD], ["change_date", NEW])


def apply_plan_changes(
    subscriptions: DataFrame, changes: DataFrame, prices: DataFrame
) -> DataFrame:
    """Apply each period's earliest pending request, closing it and opening a new one at list price.

    The change date overwrites the old period's end date, even an earlier one. Requests targeting a
    period opened in this run are deferred to the next run, or to ``replay_plan_changes``.
    """
    earliest_changes = select_earliest_changes(
        subscriptions, changes
    ).withColumnsRenamed({OLD: "subscription_id", "plan_id": "new_plan_id"})
    joined = subscriptions.join(earliest_changes, "subscription_id", "left")
    existing = joined.withColumn("end_date", F.coalesce("change_date", "end_date"))
    inserts = joined.filter(F.isnotnull(NEW)).selectExpr(
        f"{NEW} AS subscription_id",
        "user_id",
        "new_plan_id AS plan_id",
        "change_date AS start_date",
    )
    return union_all(
        [existing.select(*subscriptions.columns), attach_plan_prices(inserts, prices)]
    )


def unapplied_changes(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the deduplicated requests that ``apply_plan_changes`` skips, with a ``reason``."""
    matched = F.lit(True)
    selected = select_earliest_changes(subscriptions, changes).select(
        NEW, matched.alias("wins")
    )
    requests = (
        changes.distinct()
        .join(_ids(subscriptions, NEW).withColumn("new_exists", matched), NEW, "left")
        .join(selected, NEW, "left")
    )
    existing_ids = _ids(subscriptions, OLD).withColumn("old_exists", matched)
    reason = first_matching_reason(
        [
            ("already_in_history", F.isnotnull("new_exists")),
            ("missing_change_date", F.isnull("change_date")),
            ("unknown_old_subscription", F.isnull("old_exists")),
            ("lost_to_earlier_request", F.isnull("wins")),
        ]
    )
    flagged = lookup(requests, existing_ids, [OLD], "left")
    return flagged.select(*changes.columns, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def replay_plan_changes(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay a backlog of chained plan changes to any depth and return the new periods.

    Each new period is traced to its root subscription in the history and inherits its user ID.
    Requests in a cycle, or in a chain with an unknown root, are never applied.
    """
    earliest_changes = materialize(select_earliest_changes(subscriptions, changes))
    edges = earliest_changes.selectExpr(f"{NEW} AS node", f"{OLD} AS parent")
    starts = earliest_changes.selectExpr(
        f"{NEW} AS node", "plan_id", "change_date AS start_date"
    )
    ends = earliest_changes.selectExpr(f"{OLD} AS node", "change_date AS end_date")
    root_users = subscriptions.selectExpr("subscription_id AS root", "user_id")
    return (
        resolve_roots(edges, root_users.select("root"))
        .join(starts, "node")
        .join(ends, "node", "left")
        .join(root_users, "root")
        .selectExpr(
            "node AS subscription_id",
            "user_id",
            "plan_id",
            "start_date",
            "end_date",
            "root AS root_subscription_id",
            "depth",
        )
    )


def _ids(subscriptions: DataFrame, alias: str) -> DataFrame:
    return subscriptions.select(F.col("subscription_id").alias(alias))
