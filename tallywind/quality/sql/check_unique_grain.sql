SELECT asset_id, ts, count(*) AS n FROM raw_telemetry GROUP BY ALL HAVING n > 1
