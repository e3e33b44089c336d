-- uses: current_incidents, dim_asset
SELECT
    CASE grouping(region, cause) WHEN 0 THEN 'cause' WHEN 1 THEN 'region' ELSE 'all' END AS level,
    region, cause, count(*) AS incident_count, count(*) FILTER (severity = 'high') AS high_count,
    avg(hours) AS mttr_hours,
    list(hours ORDER BY hours NULLS LAST)[(9 * count(hours) + 9) // 10] AS p90_hours
FROM (
    SELECT *, if(duration_hours >= 0, duration_hours::BIGINT, NULL) AS hours FROM current_incidents
)
LEFT JOIN dim_asset USING (asset_id)
GROUP BY ROLLUP (region, cause)
