-- uses: valid_readings, dim_asset
SELECT asset_id, max(ts) AS last_ts,
    CASE
        WHEN last_ts IS NULL THEN 'never_seen'
        WHEN last_ts < max(last_ts) OVER () - INTERVAL 3 HOUR THEN 'silent'
        WHEN min(is_up) = 1 THEN 'up'
        ELSE 'down'
    END AS state
FROM dim_asset
LEFT JOIN (FROM valid_readings QUALIFY ts = max(ts) OVER (PARTITION BY asset_id)) USING (asset_id)
GROUP BY asset_id
