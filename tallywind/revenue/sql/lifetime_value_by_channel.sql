-- uses: user_months, dim_user
SELECT cohort_month, signup_channel, date_diff('month', cohort_month, month)::INT AS months_since,
    count(*) AS signups, coalesce(sum(mrr), 0) / 12 AS mrr_gbp,
    sum(mrr_gbp) OVER (PARTITION BY cohort_month, signup_channel ORDER BY month) / signups
        AS value_per_signup_gbp
FROM (
    SELECT *, date_trunc('month', created_at)::DATE AS cohort_month,
        unnest(generate_series(cohort_month, DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS month
    FROM dim_user
)
LEFT JOIN user_months USING (user_id, month)
GROUP BY cohort_month, signup_channel, month
