-- uses: valid_events, accepted_values
SELECT user_id, count(*) AS event_count
FROM valid_events
SEMI JOIN accepted_values ON column_name = 'event_type' AND event_type IN accepted
WHERE user_id IS NOT NULL
GROUP BY user_id
