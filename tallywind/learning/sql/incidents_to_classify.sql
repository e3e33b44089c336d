-- uses: current_incidents
SELECT incident_id,
    if(cause IN ('maintenance', 'network', 'hardware', 'weather'), cause, NULL) AS recorded_cause
FROM current_incidents
WHERE start_ts >= DATE '2026-01-10' OR recorded_cause IS NULL
