-- uses: cleaned_events
FROM cleaned_events WHERE event_id IS NOT NULL AND event_type NOT IN ('', 'none', 'nan', 'null')
