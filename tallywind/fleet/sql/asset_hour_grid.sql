-- uses: valid_readings, dim_asset
SELECT g.asset_id, g.ts, count(r.ts) AS readings
FROM (
    SELECT asset_id,
        unnest(range(TIMESTAMP '2025-11-25', TIMESTAMP '2026-02-01', INTERVAL 1 HOUR)) AS ts
    FROM dim_asset
) g
LEFT JOIN valid_readings r ON r.asset_id = g.asset_id AND date_trunc('hour', r.ts) = g.ts
GROUP BY ALL
