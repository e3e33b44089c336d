-- uses: closed_ticket_versions, valid_readings
SELECT DISTINCT incident_id, asset_id, ts
FROM closed_ticket_versions JOIN valid_readings USING (asset_id)
WHERE status = 'down' AND start_ts <= ts AND ts < end_ts
