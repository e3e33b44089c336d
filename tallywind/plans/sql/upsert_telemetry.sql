-- uses: valid_readings
SELECT * EXCLUDE (is_up)
FROM valid_readings
QUALIFY row_number() OVER (
    PARTITION BY asset_id, ts
    ORDER BY loaded_at DESC, status DESC NULLS LAST, wind_speed_ms DESC NULLS LAST
) = 1
