-- uses: stg_telemetry, kept_assets
FROM (SELECT DISTINCT * FROM stg_telemetry)
SEMI JOIN kept_assets USING (asset_id)
WHERE status IN ('up', 'down')
QUALIFY count(*) OVER (PARTITION BY asset_id, ts) = 1
