"""Cluster users by their mix of product feature usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywind.sources.scratch import materialize
from tallywind.vocabulary import EVENT_TYPES

SHARE_COLUMNS = [f"{event_type}_share" for event_type in EVENT_TYPES]


def build_usage_profiles(events: DataFrame) -> DataFrame:
    """Return each user's ``event_count`` across known event types, and each type's share of it."""
    valid_events = events.filter(
        F.isnotnull("user_id") & F.col("event_type").isin(*EVENT_TYPES)
    )
    return valid_events.groupBy("user_id").agg(
        F.count("*").alias("event_count"),
        *(
            F.expr(f"count_if(event_type = '{event_type}') / count(*)").alias(share_col)
            for event_type, share_col in zip(EVENT_TYPES, SHARE_COLUMNS, strict=True)
        ),
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``segment`` column by running k-means on the event type shares."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    assembled = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform(profiles)
    # Spark's default solver fails if there are fewer distinct profiles than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        solver="row",
        maxIter=100,
        tol=1e-3,
        predictionCol="segment",
    )
    return kmeans.fit(assembled).transform(assembled).drop("features")


def segment_profiles(assignments: DataFrame) -> DataFrame:
    """Return the user count and mean usage profile for each segment."""
    return assignments.groupBy("segment").agg(
        F.count("*").alias("users"),
        *(F.avg(share_col).alias(share_col) for share_col in SHARE_COLUMNS),
    )
