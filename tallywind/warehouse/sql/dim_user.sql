-- uses: stg_users
FROM stg_users
