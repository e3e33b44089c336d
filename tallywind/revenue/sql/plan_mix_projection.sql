-- uses: priced_periods, dim_user
WITH RECURSIVE observed AS (
    SELECT m.user_id, month, coalesce(plan_id, 'none') AS state
    FROM (
        SELECT user_id, unnest(
            generate_series(date_trunc('month', created_at), DATE '2026-01-01', INTERVAL 1 MONTH)
        )::DATE AS month
        FROM dim_user
    ) m
    LEFT JOIN priced_periods p
        ON p.user_id = m.user_id AND start_date <= last_day(month) AND last_day(month) < until
    QUALIFY row_number() OVER (
        PARTITION BY m.user_id, month ORDER BY start_date DESC, subscription_id DESC
    ) = 1
),
moves AS (
    SELECT a.state, b.state AS next_state,
        count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS chance
    FROM observed a JOIN observed b ON a.user_id = b.user_id AND b.month = last_day(a.month) + 1
    GROUP BY a.state, b.state
),
chances AS (
    FROM moves
    UNION ALL
    SELECT DISTINCT state, state, (state NOT IN (SELECT state FROM moves))::INT FROM observed
),
projection AS (
    SELECT 0 AS months_ahead, state,
        (count(*) FILTER (month = DATE '2026-01-01'))::DOUBLE AS expected_users
    FROM observed
    GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, next_state, sum(expected_users * chance)
    FROM projection JOIN chances USING (state)
    WHERE months_ahead < 24
    GROUP BY ALL
)
FROM projection
