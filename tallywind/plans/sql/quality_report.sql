-- uses: model_rows, accepted_values
WITH declared(model, not_null, "unique", accepted_values, relationships, whole_row) AS (VALUES
    ('stg_users', 'user_id created_at signup_channel', 'user_id', 'signup_channel', NULL, NULL),
    ('stg_subscriptions', 'subscription_id user_id plan_id start_date',
        'subscription_id', 'plan_id', NULL, NULL),
    ('stg_events', 'event_id user_id event_type event_ts', 'event_id', 'event_type', NULL, NULL),
    ('stg_assets', 'asset_id asset_type region capacity_kw',
        'asset_id', 'asset_type region', NULL, NULL),
    ('stg_telemetry', 'asset_id ts status', NULL, 'status', 'asset_id', NULL),
    ('stg_incidents', 'incident_id asset_id start_ts end_ts severity cause',
        'incident_id', 'severity cause', 'asset_id', 'interval_order'),
    ('dim_user', 'user_id created_at signup_channel', 'user_id', NULL, NULL, NULL),
    ('dim_asset', 'asset_id asset_type region capacity_kw', 'asset_id', NULL, NULL, NULL),
    ('fct_asset_uptime_hourly', 'asset_id ts is_up', NULL, 'is_up', 'asset_id', 'unique_grain'),
    ('fct_asset_uptime_daily', 'asset_id date_day uptime_pct downtime_hours total_hours',
        NULL, NULL, 'asset_id', 'unique_grain range'),
    ('fct_incidents', 'incident_id asset_id start_ts end_ts duration_hours severity cause',
        'incident_id', NULL, 'asset_id', 'interval_order'),
    ('fct_usage_daily', 'user_id date_day event_count is_active',
        NULL, 'is_active', 'user_id', 'unique_grain'),
    ('fct_mrr_daily', 'date_day mrr_gbp paying_users', 'date_day', NULL, NULL, 'non_negative'),
    ('mart_uptime_region_daily',
        'date_day region asset_type avg_uptime_pct downtime_hours total_hours n_assets',
        NULL, NULL, NULL, 'range'),
    ('mart_worst_assets_daily',
        'date_day asset_id region asset_type uptime_pct downtime_hours total_hours',
        NULL, NULL, NULL, 'unique_grain range'),
    ('mart_mttr_region_daily',
        'date_day region asset_type mttr_hours incident_count fleet_assets '
            || 'incidents_per_100_assets',
        NULL, NULL, NULL, 'non_negative'),
    ('mart_retention_cohorts', 'cohort_month cohort_size retained_d7_rate retained_d30_rate',
        NULL, NULL, NULL, 'range'),
    ('mart_revenue_summary_monthly',
        'month_start avg_mrr_gbp end_of_month_mrr_gbp avg_paying_users end_of_month_paying_users',
        'month_start', NULL, NULL, 'non_negative')
),
checks AS (
    SELECT model, check_name, unnest(string_split(names, ' ')) AS column_name
    FROM declared
    UNPIVOT (names FOR check_name IN (not_null, "unique", accepted_values, relationships))
    UNION ALL SELECT model, unnest(string_split(whole_row, ' ')), '*' FROM declared
),
cells AS (
    SELECT model, column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM model_rows)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    GROUP BY ALL
),
findings(model, check_name, column_name, n) AS (
    SELECT model, check_name, column_name, n
    FROM checks JOIN (SELECT model, count(*) AS n FROM model_rows GROUP BY ALL) USING (model)
    WHERE check_name = 'not_null'
    UNION ALL SELECT model, 'not_null', column_name, -n FROM cells
    UNION ALL SELECT model, 'unique', column_name, 1 FROM cells WHERE n > 1
    UNION ALL SELECT model, 'accepted_values', column_name, 1
    FROM cells JOIN accepted_values USING (column_name)
    WHERE NOT list_contains(accepted, value)
    UNION ALL SELECT model, 'relationships', column_name, n
    FROM cells
    WHERE (column_name = 'user_id' AND value NOT IN (SELECT user_id FROM dim_user))
        OR (column_name = 'asset_id' AND value NOT IN (SELECT asset_id FROM dim_asset))
    UNION ALL SELECT model, 'unique_grain', '*', 1
    FROM model_rows
    GROUP BY model, user_id, asset_id, ts, date_day
    HAVING count(*) > 1
    UNION ALL SELECT model, 'interval_order', '*', 1 FROM model_rows WHERE end_ts <= start_ts
    UNION ALL SELECT model, 'range', '*', 1
    FROM model_rows
    WHERE least(*COLUMNS('_pct$|_rate$')) < 0 OR greatest(*COLUMNS('_pct$|_rate$')) > 1
    UNION ALL SELECT model, 'non_negative', '*', 1
    FROM model_rows
    WHERE least(*COLUMNS('mrr_gbp$|paying_users$|^mttr_hours$|^incident_count$|_assets$')) < 0
)
SELECT model, check_name, column_name, coalesce(sum(n), 0)::BIGINT AS failures,
    failures = 0 AS passed
FROM checks LEFT JOIN findings USING (model, check_name, column_name)
GROUP BY model, check_name, column_name
