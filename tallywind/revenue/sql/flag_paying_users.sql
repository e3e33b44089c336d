SELECT *, EXISTS (FROM raw_subscriptions s WHERE s.user_id = u.user_id) AS is_paid FROM raw_users u
