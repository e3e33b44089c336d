-- uses: valid_events
SELECT * EXCLUDE (loaded_at) FROM valid_events
