-- uses: stg_incidents, kept_assets
FROM (SELECT DISTINCT * FROM stg_incidents)
SEMI JOIN accepted_values s ON s.column_name = 'severity' AND severity IN s.accepted
SEMI JOIN accepted_values c ON c.column_name = 'cause' AND cause IN c.accepted
SEMI JOIN kept_assets USING (asset_id)
WHERE end_ts > start_ts AND duration_hours >= 0
QUALIFY count(*) OVER (PARTITION BY incident_id) = 1
