-- uses: fct_incidents, dim_asset, valid_readings
SELECT asset_id, count(*) AS incident_count, sum(duration_hours)::BIGINT AS incident_hours,
    (SELECT count(*) FROM valid_readings r WHERE r.asset_id = a.asset_id AND is_up = 0)
        AS downtime_hours
FROM dim_asset a JOIN fct_incidents USING (asset_id)
WHERE region = 'north_sea' AND duration_hours >= 3
GROUP BY asset_id
