-- uses: fct_asset_uptime_daily
SELECT date_trunc('week', date_day)::DATE AS metric_time, avg(uptime_pct) AS uptime_pct
FROM fct_asset_uptime_daily
GROUP BY ALL
