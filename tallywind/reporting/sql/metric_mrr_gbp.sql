-- uses: fct_mrr_daily
SELECT date_day AS metric_time, mrr_gbp FROM fct_mrr_daily
