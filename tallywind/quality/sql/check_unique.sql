SELECT table_name, id_value, count(*) AS n
FROM (
    SELECT 'raw_users' AS table_name, user_id AS id_value FROM raw_users
    UNION ALL SELECT 'raw_subscriptions', subscription_id FROM raw_subscriptions
    UNION ALL SELECT 'raw_events', event_id FROM raw_events
    UNION ALL SELECT 'raw_assets', asset_id FROM raw_assets
    UNION ALL SELECT 'raw_incidents', incident_id FROM raw_incidents
)
WHERE id_value IS NOT NULL
GROUP BY ALL
HAVING n > 1
