-- uses: stg_users, stg_subscriptions, stg_events, stg_assets, stg_telemetry, stg_incidents
-- uses: dim_user, dim_asset, dim_time_spine, fct_asset_uptime_hourly, fct_asset_uptime_daily
-- uses: fct_incidents, fct_usage_daily, fct_mrr_daily, mart_uptime_region_daily
-- uses: mart_worst_assets_daily, mart_mttr_region_daily, mart_retention_cohorts
-- uses: mart_revenue_summary_monthly
SELECT 'stg_users' AS model, * FROM stg_users
UNION ALL BY NAME
SELECT 'stg_subscriptions' AS model, * FROM stg_subscriptions
UNION ALL BY NAME
SELECT 'stg_events' AS model, * FROM stg_events
UNION ALL BY NAME
SELECT 'stg_assets' AS model, * FROM stg_assets
UNION ALL BY NAME
SELECT 'stg_telemetry' AS model, * FROM stg_telemetry
UNION ALL BY NAME
SELECT 'stg_incidents' AS model, * FROM stg_incidents
UNION ALL BY NAME
SELECT 'dim_user' AS model, * FROM dim_user
UNION ALL BY NAME
SELECT 'dim_asset' AS model, * FROM dim_asset
UNION ALL BY NAME
SELECT 'dim_time_spine' AS model, * FROM dim_time_spine
UNION ALL BY NAME
SELECT 'fct_asset_uptime_hourly' AS model, * FROM fct_asset_uptime_hourly
UNION ALL BY NAME
SELECT 'fct_asset_uptime_daily' AS model, * FROM fct_asset_uptime_daily
UNION ALL BY NAME
SELECT 'fct_incidents' AS model, * FROM fct_incidents
UNION ALL BY NAME
SELECT 'fct_usage_daily' AS model, * FROM fct_usage_daily
UNION ALL BY NAME
SELECT 'fct_mrr_daily' AS model, * FROM fct_mrr_daily
UNION ALL BY NAME
SELECT 'mart_uptime_region_daily' AS model, * FROM mart_uptime_region_daily
UNION ALL BY NAME
SELECT 'mart_worst_assets_daily' AS model, * FROM mart_worst_assets_daily
UNION ALL BY NAME
SELECT 'mart_mttr_region_daily' AS model, * FROM mart_mttr_region_daily
UNION ALL BY NAME
SELECT 'mart_retention_cohorts' AS model, * FROM mart_retention_cohorts
UNION ALL BY NAME
SELECT 'mart_revenue_summary_monthly' AS model, * FROM mart_revenue_summary_monthly
