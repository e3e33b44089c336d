-- uses: valid_events
SELECT user_id, event_ts::DATE AS date_day, count(*) AS event_count,
    count(*) FILTER (event_type = 'create_alert') AS create_alert_count,
    count(*) FILTER (event_type = 'export_report') AS export_report_count,
    max(loaded_at) AS last_loaded_at
FROM valid_events
GROUP BY ALL
