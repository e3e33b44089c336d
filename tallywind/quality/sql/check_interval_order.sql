FROM (
    SELECT 'raw_incidents' AS table_name, incident_id AS row_id, start_ts, end_ts FROM raw_incidents
    UNION ALL SELECT 'raw_subscriptions', subscription_id, start_date::DATE, end_date::DATE
    FROM raw_subscriptions
)
WHERE end_ts <= start_ts
