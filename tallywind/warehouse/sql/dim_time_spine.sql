-- uses: fct_mrr_daily, fct_usage_daily, fct_asset_uptime_daily
SELECT unnest(generate_series(min(date_day), max(date_day), INTERVAL 1 DAY))::DATE AS date_day
FROM (
    SELECT date_day FROM fct_mrr_daily
    UNION SELECT date_day FROM fct_usage_daily
    UNION SELECT date_day FROM fct_asset_uptime_daily
)
