-- uses: stg_subscriptions
SELECT *, coalesce(end_date, DATE '9999-12-31') AS until,
    CASE billing_period
        WHEN 'monthly' THEN 12 * price_gbp::BIGINT WHEN 'annual' THEN price_gbp ELSE 0
    END AS twelfths
FROM stg_subscriptions
