-- uses: paid_periods
SELECT user_id, (count(*) FILTER (start_date <= created_at::DATE + 60) > 0)::INT AS converted
FROM raw_users LEFT JOIN paid_periods USING (user_id)
WHERE created_at >= DATE '2025-08-01'
GROUP BY user_id
