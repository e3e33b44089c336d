SELECT * REPLACE (
    duration_hours::INT AS duration_hours, lower(severity) AS severity, lower(cause) AS cause
)
FROM raw_incidents
WHERE COLUMNS(['incident_id', 'asset_id', 'start_ts', 'end_ts']) IS NOT NULL
