-- uses: events_since_signup
SELECT cohort_month, (age // 7)::INT AS week_n, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention_rate
FROM events_since_signup
JOIN (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size
    FROM events_since_signup
    GROUP BY ALL
) USING (cohort_month)
WHERE age >= 0
GROUP BY cohort_month, week_n, cohort_size
