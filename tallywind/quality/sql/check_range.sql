SELECT asset_id, ts, wind_speed_ms
FROM raw_telemetry
WHERE wind_speed_ms < 0 OR wind_speed_ms > 75 OR isnan(wind_speed_ms)
