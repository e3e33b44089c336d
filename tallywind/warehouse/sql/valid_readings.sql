SELECT * REPLACE (lower(status) AS status), (lower(status) IS NOT DISTINCT FROM 'up')::INT AS is_up
FROM raw_telemetry
WHERE COLUMNS(['asset_id', 'ts']) IS NOT NULL
