-- uses: stg_users, accepted_values
SELECT DISTINCT *
FROM stg_users
SEMI JOIN accepted_values ON column_name = 'signup_channel' AND signup_channel IN accepted
WHERE created_at IS NOT NULL
