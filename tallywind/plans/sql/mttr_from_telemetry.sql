-- uses: derive_incidents, dim_asset
SELECT start_ts::DATE AS date_day, region, asset_type, avg(duration_hours) AS mttr_hours,
    count(*) AS incident_count, max(peers) AS fleet_assets,
    100 * incident_count / fleet_assets AS incidents_per_100_assets
FROM derive_incidents
JOIN (SELECT *, count(*) OVER (PARTITION BY region, asset_type) AS peers FROM dim_asset)
    USING (asset_id)
WHERE region IS NOT NULL AND asset_type IS NOT NULL
GROUP BY date_day, region, asset_type
