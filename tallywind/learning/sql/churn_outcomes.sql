-- uses: paid_periods
SELECT user_id, 1 - max((DATE '2026-01-30' BETWEEN start_date AND until - 1)::INT) AS churned
FROM paid_periods
GROUP BY user_id
HAVING bool_or(DATE '2025-12-01' BETWEEN start_date AND until - 1)
