-- uses: valid_readings, dim_asset
SELECT asset_id, ts, region, wind_speed_ms
FROM valid_readings JOIN dim_asset USING (asset_id)
WHERE wind_speed_ms BETWEEN 0 AND 75
