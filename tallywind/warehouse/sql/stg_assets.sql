SELECT * REPLACE (
    lower(asset_type) AS asset_type, lower(region) AS region,
    installed_at::DATE AS installed_at, capacity_kw::INT AS capacity_kw
)
FROM raw_assets
WHERE asset_id IS NOT NULL
