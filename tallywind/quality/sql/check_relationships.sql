SELECT 'raw_events' AS table_name, user_id AS missing_id, event_ts AS row_ts
FROM raw_events ANTI JOIN raw_users USING (user_id) WHERE user_id IS NOT NULL
UNION ALL SELECT 'raw_subscriptions', user_id, start_date
FROM raw_subscriptions ANTI JOIN raw_users USING (user_id) WHERE user_id IS NOT NULL
UNION ALL SELECT 'raw_telemetry', asset_id, ts
FROM raw_telemetry ANTI JOIN raw_assets USING (asset_id) WHERE asset_id IS NOT NULL
UNION ALL SELECT 'raw_incidents', asset_id, start_ts
FROM raw_incidents ANTI JOIN raw_assets USING (asset_id) WHERE asset_id IS NOT NULL
