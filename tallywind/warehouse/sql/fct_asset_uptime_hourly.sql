-- uses: valid_readings
SELECT asset_id, ts, is_up FROM valid_readings
