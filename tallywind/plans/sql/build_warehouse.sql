-- uses: quality_report
WITH RECURSIVE lineage(model, inputs) AS (VALUES
    ('stg_users', []),
    ('stg_subscriptions', []),
    ('stg_events', []),
    ('stg_assets', []),
    ('stg_telemetry', []),
    ('stg_incidents', []),
    ('dim_user', ['stg_users']),
    ('dim_asset', ['stg_assets']),
    ('dim_time_spine', ['fct_mrr_daily', 'fct_usage_daily', 'fct_asset_uptime_daily']),
    ('fct_asset_uptime_hourly', ['stg_telemetry']),
    ('fct_asset_uptime_daily', ['fct_asset_uptime_hourly']),
    ('fct_incidents', ['stg_incidents']),
    ('fct_usage_daily', ['stg_events']),
    ('fct_mrr_daily', ['stg_subscriptions']),
    ('mart_uptime_region_daily', ['fct_asset_uptime_daily', 'dim_asset']),
    ('mart_worst_assets_daily', ['fct_asset_uptime_daily', 'dim_asset']),
    ('mart_mttr_region_daily', ['fct_incidents', 'dim_asset']),
    ('mart_retention_cohorts', ['dim_user', 'fct_usage_daily']),
    ('mart_revenue_summary_monthly', ['fct_mrr_daily'])
),
skipped AS (
    SELECT l.model FROM lineage l JOIN quality_report q ON q.model IN l.inputs WHERE NOT passed
    UNION SELECT l.model FROM lineage l JOIN skipped s ON s.model IN l.inputs
),
attempted AS (
    SELECT model, (SELECT count(*) FROM model_rows r WHERE r.model = l.model) AS row_count,
        (SELECT count(*) FROM quality_report q WHERE q.model = l.model AND NOT passed) AS failed
    FROM lineage l ANTI JOIN skipped USING (model)
)
SELECT model, if(failed > 0, 'failed', 'built') AS status, row_count, failed AS failed_checks
FROM attempted
UNION ALL SELECT model, 'skipped', NULL, NULL FROM skipped
