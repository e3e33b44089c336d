-- uses: valid_readings
SELECT asset_id, ts::DATE AS date_day, count(*) FILTER (in_time) AS published_hours,
    avg(is_up) FILTER (in_time) AS published_uptime_pct, count(*) AS total_hours,
    avg(is_up) AS uptime_pct
FROM (SELECT *, loaded_at <= ts::DATE + INTERVAL 30 HOUR AS in_time FROM valid_readings)
GROUP BY ALL
HAVING total_hours > published_hours
