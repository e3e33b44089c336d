-- uses: valid_readings
SELECT asset_id, min(ts) AS start_ts, max(ts) + INTERVAL 1 HOUR AS end_ts,
    ((epoch_us(end_ts) - epoch_us(start_ts)) // 3600000000)::INT AS duration_hours
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 1 HOUR)
        OVER (PARTITION BY asset_id ORDER BY ts) AS run
    FROM (
        SELECT *, ts - lag(ts) OVER (PARTITION BY asset_id ORDER BY ts) AS pause
        FROM valid_readings
        WHERE status = 'down'
    )
)
GROUP BY asset_id, run
