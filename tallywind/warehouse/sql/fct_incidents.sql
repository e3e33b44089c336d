-- uses: stg_incidents
FROM stg_incidents
