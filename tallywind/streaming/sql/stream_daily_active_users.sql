-- uses: valid_events
SELECT event_ts::DATE AS date_day, count(DISTINCT user_id) AS dau, count(*) AS event_count
FROM valid_events
WHERE event_ts IS NOT NULL
GROUP BY ALL
