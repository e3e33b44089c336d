SELECT table_name, loaded_at::DATE AS load_day, count(*) AS row_count,
    count(*) FILTER (delay > 86400) AS late_rows, count(*) FILTER (delay < 0) AS early_rows,
    max(delay) AS max_delay_seconds,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_seconds
FROM (
    SELECT *, floor((epoch_us(loaded_at) - epoch_us(due)) / 1e6)::BIGINT AS delay
    FROM (
        SELECT 'raw_events' AS table_name, loaded_at, event_ts AS due FROM raw_events
        UNION ALL SELECT 'raw_telemetry', loaded_at, ts FROM raw_telemetry
        UNION ALL SELECT 'raw_incidents', loaded_at, end_ts FROM raw_incidents
    )
    WHERE due IS NOT NULL
)
GROUP BY ALL
