"""Streaming jobs for product events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywind.functions.predicates import first_matching_reason
from tallywind.sources.feeds import ddl
from tallywind.sources.merged import make_sum_combiner
from tallywind.sources.scratch import cached
from tallywind.sources.tables import with_day
from tallywind.streaming.runner import CATCH_UP, Pace, StreamJob
from tallywind.warehouse.staging import has_usable_type, standardise, stg_events

CLEAN_EVENTS_SCHEMA = (
    "event_id string, user_id string, event_type string, event_ts timestamp_ntz"
)
DAILY_USERS_SCHEMA = "date_day date, dau bigint, event_count bigint, year int"


def stream_ingest_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Clean and deduplicate incoming events into ``clean_events``, and return that table.

    Events are deduplicated on ID, user, type and timestamp, so distinct events that share an ID
    are all kept. Invalid rows are written unchanged to ``rejected_events``, with a reason.
    """
    job = StreamJob(spark, "ingest_events", source_dir, output_dir, pace)
    clean_table = job.appended_table("clean_events", CLEAN_EVENTS_SCHEMA, "event_ts")
    rejected_table = job.appended_table(
        "rejected_events", f"{ddl('events')}, reason string", "loaded_at"
    )

    def process_batch(batch_id: int, raw_df: DataFrame) -> None:
        events_df = _with_rejection_reason(raw_df)
        clean_table.append_new(batch_id, events_df.filter("reason IS NULL"))
        rejected_df = events_df.filter("reason IS NOT NULL").select("raw.*", "reason")
        rejected_table.append(batch_id, rejected_df)

    job.run(["events"], process_batch)
    return clean_table.read()


def stream_daily_active_users(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain exact DAU and daily event counts in ``daily_active_users``, and return that table.

    Distinct counts are not additive across batches, so ``seen_user_days`` tracks the (day, user)
    pairs already counted and only new pairs increment DAU.
    """
    job = StreamJob(spark, "daily_active_users", source_dir, output_dir, pace)
    seen_table = job.appended_table(
        "seen_user_days", "date_day date, user_id string", "date_day"
    )
    dau_table = job.merged_table("daily_active_users", DAILY_USERS_SCHEMA, "year")

    def process_batch(batch_id: int, raw_df: DataFrame) -> None:
        events_df = with_day(
            stg_events(raw_df).filter("event_ts IS NOT NULL"), "event_ts"
        )
        with cached(events_df.groupBy("date_day", "user_id").count()) as user_days_df:
            new_user_days_df = seen_table.append_new(
                batch_id, user_days_df.filter("user_id IS NOT NULL")
            )
            changes_df = (
                user_days_df.selectExpr("date_day", "0 AS dau", "count AS event_count")
                .unionByName(
                    new_user_days_df.selectExpr(
                        "date_day", "1 AS dau", "0 AS event_count"
                    )
                )
                .withColumn("year", F.year("date_day"))
            )
            dau_table.merge(
                str(batch_id), changes_df, make_sum_combiner(["year", "date_day"])
            )

    job.run(["events"], process_batch)
    return dau_table.read().drop("year")


def _with_rejection_reason(raw_df: DataFrame) -> DataFrame:
    reason = first_matching_reason(
        [
            ("missing_event_id", F.isnull("event_id")),
            ("unusable_event_type", F.isnull("event_type") | ~has_usable_type()),
            ("missing_user_id", F.isnull("user_id")),
            ("missing_event_ts", F.isnull("event_ts")),
        ]
    )
    return standardise(raw_df, "events", [F.struct("*").alias("raw")]).withColumn(
        "reason", reason
    )
