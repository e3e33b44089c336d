-- uses: valid_events
SELECT date_trunc('week', event_ts)::DATE AS metric_time, 1 AS is_active,
    count(DISTINCT user_id) AS dau
FROM valid_events
GROUP BY metric_time
