-- uses: closed_ticket_versions
SELECT * EXCLUDE (loaded_at) FROM closed_ticket_versions
