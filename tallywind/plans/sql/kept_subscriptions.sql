-- uses: stg_subscriptions, accepted_values
SELECT DISTINCT *
FROM stg_subscriptions
SEMI JOIN accepted_values ON column_name = 'plan_id' AND plan_id IN accepted
WHERE user_id IS NOT NULL AND start_date IS NOT NULL
