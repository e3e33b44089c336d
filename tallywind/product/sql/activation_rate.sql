-- uses: events_since_signup
SELECT cohort_month, signup_channel, count(DISTINCT user_id) AS signups,
    count(DISTINCT user_id)
        FILTER (age BETWEEN 0 AND 6 AND event_type IN ('create_alert', 'export_report'))
        AS activated_users,
    activated_users / signups AS activation_rate
FROM events_since_signup
WHERE cohort_month IS NOT NULL
GROUP BY cohort_month, signup_channel
