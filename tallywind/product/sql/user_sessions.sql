-- uses: attributable_events
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (event_type IN ('create_alert', 'export_report')) AS key_actions
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM (
        SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
        FROM attributable_events
    )
)
GROUP BY user_id, visit
