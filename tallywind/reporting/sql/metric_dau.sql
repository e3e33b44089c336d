-- uses: valid_events
SELECT event_ts::DATE AS metric_time, count(DISTINCT user_id) AS dau FROM valid_events GROUP BY ALL
