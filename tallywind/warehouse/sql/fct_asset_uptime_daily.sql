-- uses: valid_readings
SELECT asset_id, ts::DATE AS date_day, sum(is_up) / count(*) AS uptime_pct,
    count(*) FILTER (is_up = 0) AS downtime_hours, count(*) AS total_hours
FROM valid_readings
GROUP BY ALL
