SELECT * REPLACE (regexp_replace(lower(event_type), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS event_type)
FROM raw_events
