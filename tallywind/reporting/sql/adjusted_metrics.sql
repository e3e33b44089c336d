-- uses: stg_subscriptions, fct_mrr_daily, fct_usage_daily, fct_asset_uptime_daily
WITH entries AS (SELECT *, effective_date::DATE AS day FROM adjustments),
periods AS (
    SELECT start_date,
        least(end_date, (SELECT min(day) FROM entries WHERE subscription_id = s.subscription_id))
            AS end_date,
        CASE billing_period WHEN 'monthly' THEN 12 * price_gbp::BIGINT WHEN 'annual' THEN price_gbp
            ELSE 0 END AS twelfths
    FROM stg_subscriptions s
)
SELECT date_day AS metric_time, 'mrr_gbp' AS metric, mrr_gbp AS reported,
    if(count(start_date) = 0, 0, sum(twelfths) / 12) AS adjusted
FROM fct_mrr_daily
LEFT JOIN periods ON start_date <= date_day AND date_day < coalesce(end_date, 'infinity')
GROUP BY date_day, mrr_gbp
UNION ALL
SELECT date_day, 'dau', count(user_id),
    count(user_id) FILTER (NOT EXISTS (FROM entries WHERE user_id = u.user_id AND day = date_day))
FROM fct_usage_daily u
GROUP BY date_day
UNION ALL
SELECT date_day, 'uptime_pct', avg(uptime_pct),
    avg(if(EXISTS (FROM entries WHERE asset_id = a.asset_id AND day = date_day), 0, uptime_pct))
FROM fct_asset_uptime_daily a
GROUP BY date_day
