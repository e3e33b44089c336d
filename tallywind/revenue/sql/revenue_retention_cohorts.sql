-- uses: user_months
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
    count(*) AS cohort_users, count(*) FILTER (mrr > 0) AS paying_users,
    sum(mrr) / sum(base) AS net_retention, sum(least(mrr, base)) / sum(base) AS gross_retention
FROM (
    SELECT *, first(month) OVER history AS cohort_month, first(mrr) OVER history AS base
    FROM user_months
    WINDOW history AS (PARTITION BY user_id ORDER BY month)
)
GROUP BY ALL
