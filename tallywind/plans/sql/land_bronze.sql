SELECT 'users' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS distinct_ids,
    min(created_at) AS first_ts, max(created_at) AS last_ts
FROM raw_users
UNION ALL SELECT 'subscriptions', count(*), count(DISTINCT subscription_id), min(start_date),
    max(start_date)
FROM raw_subscriptions
UNION ALL SELECT 'events', count(*), count(DISTINCT event_id), min(event_ts), max(event_ts)
FROM raw_events
UNION ALL SELECT 'assets', count(*), count(DISTINCT asset_id), min(installed_at), max(installed_at)
FROM raw_assets
UNION ALL SELECT 'telemetry', count(*), count(DISTINCT asset_id), min(ts), max(ts)
FROM raw_telemetry
UNION ALL SELECT 'incidents', count(*), count(DISTINCT incident_id), min(start_ts), max(start_ts)
FROM raw_incidents
