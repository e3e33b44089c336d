-- uses: valid_readings, dim_asset
SELECT date_trunc('hour', ts) AS hour_start, region, asset_type, count(*) AS readings,
    count(*) FILTER (is_up = 0) AS down_readings, avg(is_up) AS uptime_pct
FROM valid_readings JOIN dim_asset USING (asset_id)
GROUP BY ALL
