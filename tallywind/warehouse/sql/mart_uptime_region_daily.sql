-- uses: fct_asset_uptime_daily, dim_asset
SELECT date_day, region, asset_type, avg(uptime_pct) AS avg_uptime_pct,
    sum(downtime_hours)::BIGINT AS downtime_hours, sum(total_hours)::BIGINT AS total_hours,
    count(DISTINCT asset_id) AS n_assets
FROM fct_asset_uptime_daily JOIN dim_asset USING (asset_id)
GROUP BY ALL
