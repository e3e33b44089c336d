SELECT date_trunc('hour', loaded_at) AS load_hour, count(*) AS row_count,
    count(*) FILTER (null_key) AS null_key_rows, count(*) FILTER (bad_status) AS bad_status_rows,
    count(*) FILTER (orphan) AS orphan_rows,
    count(*) FILTER (null_key OR bad_status OR orphan) AS failed_rows
FROM (
    SELECT loaded_at, asset_id IS NULL OR ts IS NULL AS null_key,
        status IS NULL OR lower(status) NOT IN ('up', 'down') AS bad_status,
        asset_id IS NOT NULL
            AND NOT EXISTS (FROM raw_assets a WHERE a.asset_id = t.asset_id) AS orphan
    FROM raw_telemetry t
)
GROUP BY ALL
