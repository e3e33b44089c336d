-- uses: fct_asset_uptime_daily, dim_asset
SELECT date_day, region, sum(capacity_kw)::BIGINT AS reporting_kw,
    sum(capacity_kw * (1 - uptime_pct)) AS unavailable_kw,
    1 - unavailable_kw / reporting_kw AS availability
FROM fct_asset_uptime_daily JOIN dim_asset USING (asset_id)
WHERE asset_type = 'turbine' AND capacity_kw > 0
GROUP BY date_day, region
