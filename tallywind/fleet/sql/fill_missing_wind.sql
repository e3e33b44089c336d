-- uses: valid_readings
WITH points AS (
    SELECT asset_id, ts, avg(wind_speed_ms) FILTER (wind_speed_ms BETWEEN 0 AND 75) AS wind
    FROM valid_readings
    GROUP BY ALL
),
measured AS (FROM points WHERE wind IS NOT NULL)
SELECT p.asset_id, p.ts,
    CASE
        WHEN p.wind IS NOT NULL THEN p.wind
        WHEN p.ts - b.ts <= INTERVAL 6 HOUR AND a.ts - p.ts <= INTERVAL 6 HOUR
        THEN b.wind + (a.wind - b.wind) * epoch(p.ts - b.ts) / epoch(a.ts - b.ts)
    END AS wind_ms,
    CASE
        WHEN p.wind IS NOT NULL THEN 'measured' WHEN wind_ms IS NOT NULL THEN 'interpolated'
        ELSE 'missing'
    END AS origin
FROM points p
ASOF LEFT JOIN measured b ON p.asset_id = b.asset_id AND p.ts > b.ts
ASOF LEFT JOIN measured a ON p.asset_id = a.asset_id AND p.ts < a.ts
