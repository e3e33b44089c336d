"""Ad-hoc SQL over the warehouse models."""

from collections.abc import Mapping
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tallywind.sources.tables import register_views

# Assets in :region with incidents lasting at least :min_hours, along with their total downtime.
# Both fact tables are aggregated per asset before the join to avoid fan-out.
LONG_INCIDENTS_BY_ASSET = """
WITH long_incidents AS (
    SELECT asset_id, count(*) AS incident_count, sum(duration_hours) AS incident_hours
    FROM fct_incidents
    WHERE duration_hours >= :min_hours
    GROUP BY asset_id
),
downtime AS (
    SELECT asset_id, sum(downtime_hours) AS downtime_hours
    FROM fct_asset_uptime_daily
    GROUP BY asset_id
)
SELECT asset_id, incident_count, incident_hours, coalesce(downtime_hours, 0) AS downtime_hours
FROM dim_asset
JOIN long_incidents USING (asset_id)
LEFT JOIN downtime USING (asset_id)
WHERE region = :region
"""


def run_sql(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    text: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the models as views and run a SQL query. Non-query statements are rejected.

    Each ``:name`` parameter is bound as a value, never interpolated into the SQL.
    """
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(
            text.rstrip("; \t\r\n")
        )
    except ParseException as error:
        raise ValueError(f"only a single query can be run: {error}") from None
    register_views(spark, models)
    return spark.sql(text, args=dict(parameters or {}))
