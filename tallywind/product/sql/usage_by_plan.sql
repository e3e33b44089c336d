-- uses: attributable_events, priced_periods
SELECT date_trunc('month', day)::DATE AS month_start, plan_id, count(*) AS event_count,
    count(DISTINCT user_id) AS active_users
FROM (
    SELECT *, (
        SELECT plan_id FROM priced_periods p
        WHERE p.user_id = e.user_id AND start_date <= day AND day < until
        ORDER BY start_date DESC, subscription_id DESC LIMIT 1
    ) AS plan_id
    FROM attributable_events e
)
GROUP BY ALL
