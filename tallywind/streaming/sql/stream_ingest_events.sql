-- uses: attributable_events
SELECT DISTINCT event_id, user_id, event_type, event_ts FROM attributable_events
