-- uses: valid_events
SELECT *, event_ts::DATE AS day FROM valid_events WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
