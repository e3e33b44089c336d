SELECT * REPLACE (
    lower(plan_id) AS plan_id, start_date::DATE AS start_date, end_date::DATE AS end_date,
    lower(billing_period) AS billing_period, price_gbp::INT AS price_gbp
)
FROM raw_subscriptions
