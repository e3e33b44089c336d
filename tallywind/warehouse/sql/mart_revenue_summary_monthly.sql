-- uses: fct_mrr_daily
SELECT date_trunc('month', date_day)::DATE AS month_start, avg(mrr_gbp) AS avg_mrr_gbp,
    last(mrr_gbp ORDER BY date_day) FILTER (mrr_gbp IS NOT NULL) AS end_of_month_mrr_gbp,
    avg(paying_users) AS avg_paying_users,
    last(paying_users ORDER BY date_day) AS end_of_month_paying_users
FROM fct_mrr_daily
GROUP BY ALL
