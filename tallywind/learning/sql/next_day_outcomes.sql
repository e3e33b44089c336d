-- uses: valid_readings
WITH days AS (
    SELECT asset_id, ts::DATE AS date_day, max((status IS NOT DISTINCT FROM 'down')::INT) AS down
    FROM valid_readings SEMI JOIN raw_assets USING (asset_id)
    GROUP BY ALL
)
SELECT today.asset_id, today.date_day, tomorrow.down AS down_next_day
FROM days today
LEFT JOIN days tomorrow
    ON tomorrow.asset_id = today.asset_id AND tomorrow.date_day = today.date_day + 1
WHERE today.date_day >= DATE '2026-01-10'
