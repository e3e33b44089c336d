-- uses: stg_assets, accepted_values
SELECT DISTINCT *
FROM stg_assets
SEMI JOIN accepted_values t ON t.column_name = 'asset_type' AND asset_type IN t.accepted
SEMI JOIN accepted_values r ON r.column_name = 'region' AND region IN r.accepted
WHERE capacity_kw IS NOT NULL
