-- uses: stg_events, kept_users
FROM (SELECT DISTINCT * FROM stg_events)
SEMI JOIN accepted_values ON column_name = 'event_type' AND event_type IN accepted
SEMI JOIN kept_users USING (user_id)
WHERE event_ts IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY event_id) = 1
