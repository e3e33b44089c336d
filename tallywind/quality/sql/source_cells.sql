SELECT 'raw_users' AS table_name, *
FROM (SELECT user_id AS row_id, COLUMNS(*)::VARCHAR FROM raw_users)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL SELECT 'raw_subscriptions', *
FROM (SELECT subscription_id AS row_id, COLUMNS(*)::VARCHAR FROM raw_subscriptions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL SELECT 'raw_events', *
FROM (SELECT event_id AS row_id, COLUMNS(*)::VARCHAR FROM raw_events)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL SELECT 'raw_assets', *
FROM (SELECT asset_id AS row_id, COLUMNS(*)::VARCHAR FROM raw_assets)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL SELECT 'raw_telemetry', *
FROM (SELECT asset_id AS row_id, COLUMNS(*)::VARCHAR FROM raw_telemetry)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
UNION ALL SELECT 'raw_incidents', *
FROM (SELECT incident_id AS row_id, COLUMNS(*)::VARCHAR FROM raw_incidents)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
