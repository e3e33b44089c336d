-- uses: stg_subscriptions, winning_changes
SELECT s.* REPLACE (coalesce(day, end_date) AS end_date)
FROM stg_subscriptions s LEFT JOIN winning_changes ON old_id = subscription_id
UNION ALL
SELECT new_id, user_id, new_plan, day, NULL, p.billing_period, p.price_gbp::INT
FROM winning_changes
JOIN stg_subscriptions ON old_id = subscription_id
LEFT JOIN plan_prices p ON p.plan_id = new_plan
