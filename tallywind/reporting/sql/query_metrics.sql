-- uses: fct_mrr_daily, fct_usage_daily, fct_asset_uptime_daily
SELECT grain, date_trunc(grain, date_day)::DATE AS metric_time, sum(mrr_gbp) AS mrr_gbp,
    CASE WHEN count(is_active) > 0 THEN count(DISTINCT user_id) END AS dau,
    avg(uptime_pct) AS uptime_pct
FROM (
    SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain
    FROM (
        FROM fct_mrr_daily
        UNION ALL BY NAME FROM fct_usage_daily
        UNION ALL BY NAME FROM fct_asset_uptime_daily
    )
)
GROUP BY grain, metric_time
