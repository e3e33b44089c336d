-- uses: paid_periods, dim_user
SELECT date_trunc('month', created_at)::DATE AS cohort_month, signup_channel, count(*) AS signups,
    count(*) FILTER (days <= 60) AS converted_users, converted_users / signups AS conversion_rate,
    median(greatest(days, 0)) FILTER (days <= 60) AS median_days
FROM (
    SELECT user_id, created_at, signup_channel, min(start_date - created_at::DATE) AS days
    FROM dim_user LEFT JOIN paid_periods USING (user_id)
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY cohort_month, signup_channel
