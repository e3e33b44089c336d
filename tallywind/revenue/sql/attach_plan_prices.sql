-- uses: stg_subscriptions
SELECT subscription_id, plan_id, s.price_gbp, p.billing_period AS list_billing_period,
    p.price_gbp::INT AS list_price_gbp, p.price_gbp - s.price_gbp AS discount_gbp
FROM stg_subscriptions s LEFT JOIN plan_prices p USING (plan_id)
