SELECT new_subscription_id AS new_id, old_subscription_id AS old_id, lower(plan_id) AS new_plan,
    change_date::DATE AS day
FROM plan_changes
WHERE change_date IS NOT NULL
    AND new_subscription_id NOT IN (SELECT subscription_id FROM raw_subscriptions)
QUALIFY row_number() OVER (PARTITION BY old_id ORDER BY day, new_id) = 1
