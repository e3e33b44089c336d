-- uses: valid_readings, dim_asset
SELECT r.asset_id, ts, wind_speed_ms, round(
    CASE if(a.asset_id IS NULL, 'north_sea', region)
        WHEN 'north_sea' THEN 9.5 WHEN 'irish_sea' THEN 8.5
        WHEN 'channel' THEN 7.5 WHEN 'atlantic' THEN 10.5 ELSE 9.0
    END + 1.5 * sin(2 * pi() * hour(ts) / 24), 2
) AS expected_wind_ms
FROM valid_readings r LEFT JOIN dim_asset a ON a.asset_id = r.asset_id
