-- uses: current_incidents
SELECT incident_id, asset_id, day::DATE AS date_day, greatest(start_ts, day) AS opens,
    least(end_ts, day + INTERVAL 1 DAY) AS closes
FROM (
    SELECT *, unnest(range(date_trunc('day', start_ts), end_ts, INTERVAL 1 DAY)) AS day
    FROM current_incidents
    WHERE end_ts > start_ts
)
