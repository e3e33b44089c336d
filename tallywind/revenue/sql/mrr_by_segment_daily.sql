-- uses: priced_periods, dim_user
SELECT day::DATE AS date_day, plan_id, country, sum(twelfths) / 12 AS mrr_gbp,
    count(DISTINCT user_id) AS paying_users
FROM (
    SELECT *, unnest(range(start_date, least(until, DATE '2026-02-01'), INTERVAL 1 DAY)) AS day
    FROM priced_periods LEFT JOIN dim_user USING (user_id)
    WHERE twelfths > 0
)
GROUP BY ALL
