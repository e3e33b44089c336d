"""Revenue reports and jobs over a directory of source feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywind.defaults import AS_OF
from tallywind.revenue import customers, mrr, plan_changes, plan_mix
from tallywind.sources.feeds import read_feed
from tallywind.sources.scratch import scratch_folder
from tallywind.sources.tables import write_tables
from tallywind.warehouse.catalog import open_models
from tallywind.warehouse.queries import stg_subscriptions
from tallywind.warehouse.staging import stg_plan_changes


def mrr_movements_monthly(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly MRR movements: new, reactivation, expansion, contraction and churn."""
    return mrr.mrr_movements_monthly(stg_subscriptions(spark, source_dir), as_of)


def mrr_by_segment_daily(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return daily MRR and paying users by plan and country."""
    models = open_models(spark, source_dir)
    return mrr.mrr_by_segment_daily(
        models["stg_subscriptions"], models["dim_user"], as_of
    )


def revenue_retention_cohorts(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return net and gross revenue retention, with customers grouped by first paid month."""
    return mrr.revenue_retention_cohorts(stg_subscriptions(spark, source_dir), as_of)


def lifetime_value_by_channel(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return cumulative revenue per signup by signup month, channel and months since signup."""
    models = open_models(spark, source_dir)
    return mrr.lifetime_value_by_channel(
        models["dim_user"], models["stg_subscriptions"], as_of
    )


def paying_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge each customer's overlapping or adjacent paid periods into continuous intervals."""
    return customers.merge_paid_periods(stg_subscriptions(spark, source_dir))


def subscription_survival(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the subscription survival curve for each plan, right-censoring active periods."""
    return customers.subscription_survival(stg_subscriptions(spark, source_dir), as_of)


def conversion_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 60-day paid conversion rate and time to convert by signup month and channel."""
    models = open_models(spark, source_dir)
    return customers.conversion_by_channel(
        models["dim_user"], models["stg_subscriptions"]
    )


def flag_paying_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all raw user records, flagging those that have ever had a subscription."""
    users = read_feed(spark, source_dir, "users")
    return customers.flag_paying_users(
        users, read_feed(spark, source_dir, "subscriptions")
    )


def attach_plan_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the billed price, list price and discount for each subscription period."""
    prices = read_feed(spark, source_dir, "plan_prices")
    return plan_changes.price_discounts(stg_subscriptions(spark, source_dir), prices)


def apply_plan_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge plan change requests into the subscription history and return the new history.

    Writes the tables ``subscription_history`` and ``unapplied_plan_changes``. The job is
    idempotent: the source feeds are not modified, so a rerun starts from the same history.
    """
    output_dir = output_dir or scratch_folder(spark)
    subscriptions = stg_subscriptions(spark, source_dir)
    changes = stg_plan_changes(read_feed(spark, source_dir, "plan_changes"))
    prices = read_feed(spark, source_dir, "plan_prices")
    tables = {
        "subscription_history": plan_changes.apply_plan_changes(
            subscriptions, changes, prices
        ),
        "unapplied_plan_changes": plan_changes.unapplied_changes(
            subscriptions, changes
        ),
    }
    return write_tables(spark, tables, output_dir)["subscription_history"]


def replay_plan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the periods opened by chained plan changes, with their root subscription and user."""
    changes = stg_plan_changes(read_feed(spark, source_dir, "plan_changes"))
    return plan_changes.replay_plan_changes(
        stg_subscriptions(spark, source_dir), changes
    )


def plan_mix_projection(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, months: int = 24
) -> DataFrame:
    """Project how many existing users will be on each plan in each future month."""
    models = open_models(spark, source_dir)
    users = models["dim_user"]
    subscriptions = models["stg_subscriptions"]
    return plan_mix.plan_mix_projection(users, subscriptions, as_of, months)
