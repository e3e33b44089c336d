-- uses: fct_asset_uptime_daily, dim_asset
SELECT date_day, asset_id, region, asset_type, capacity_kw, daily.* EXCLUDE (asset_id, date_day)
FROM dim_asset JOIN fct_asset_uptime_daily daily USING (asset_id)
QUALIFY rank() OVER (PARTITION BY date_day ORDER BY uptime_pct, -downtime_hours, asset_id) <= 10
