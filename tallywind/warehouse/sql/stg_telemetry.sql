-- uses: valid_readings
SELECT * EXCLUDE (loaded_at, is_up) FROM valid_readings
