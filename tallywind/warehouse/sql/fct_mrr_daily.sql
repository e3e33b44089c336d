-- uses: priced_periods
SELECT day::DATE AS date_day, sum(twelfths) / 12 AS mrr_gbp,
    count(DISTINCT user_id) FILTER (twelfths > 0) AS paying_users
FROM (
    SELECT *, unnest(range(start_date, least(until, horizon), INTERVAL 1 DAY)) AS day
    FROM (
        SELECT *, coalesce(max(end_date) OVER (), DATE '2026-02-01') AS horizon FROM priced_periods
    )
)
GROUP BY ALL
