-- uses: paid_periods
FROM (
    SELECT m.user_id, month, coalesce(sum(twelfths), 0) AS mrr
    FROM (
        SELECT user_id, unnest(generate_series(
            date_trunc('month', min(start_date)), DATE '2026-01-01', INTERVAL 1 MONTH
        ))::DATE AS month
        FROM paid_periods
        GROUP BY user_id
    ) m
    LEFT JOIN paid_periods p
        ON p.user_id = m.user_id AND start_date <= last_day(month) AND last_day(month) < until
    GROUP BY ALL
)
QUALIFY sum(mrr) OVER (PARTITION BY user_id ORDER BY month) > 0
