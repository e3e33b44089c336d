-- uses: stg_assets
FROM stg_assets
