SELECT user_id, created_at, upper(country) AS country, lower(signup_channel) AS signup_channel
FROM raw_users
