-- uses: events_since_signup
SELECT cohort_month, count(DISTINCT user_id) AS cohort_size,
    count(DISTINCT user_id) FILTER (age BETWEEN 7 AND 13) AS retained_d7_users,
    count(DISTINCT user_id) FILTER (age BETWEEN 30 AND 36) AS retained_d30_users,
    retained_d7_users / cohort_size AS retained_d7_rate,
    retained_d30_users / cohort_size AS retained_d30_rate
FROM events_since_signup
GROUP BY cohort_month
