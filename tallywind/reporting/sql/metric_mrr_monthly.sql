-- uses: fct_mrr_daily
SELECT date_trunc('month', date_day)::DATE AS metric_time, sum(mrr_gbp) AS mrr_gbp
FROM fct_mrr_daily
GROUP BY ALL
