-- uses: detect_outages, dim_asset
SELECT asset_id, coalesce(readings, 0) AS readings, uptime_pct,
    coalesce(outage_count, 0) AS outage_count, mttr_hours, longest_outage_hours, mtbf_hours
FROM dim_asset
LEFT JOIN (
    SELECT asset_id, count(*) AS readings, avg(is_up) AS uptime_pct FROM valid_readings GROUP BY ALL
) USING (asset_id)
LEFT JOIN (
    SELECT asset_id, count(*) AS outage_count, avg(epoch(end_ts - start_ts)) / 3600 AS mttr_hours,
        max(epoch(end_ts - start_ts)) / 3600 AS longest_outage_hours,
        avg(epoch(start_ts - recovered)) / 3600 AS mtbf_hours
    FROM (
        SELECT *, lag(end_ts) OVER (PARTITION BY asset_id ORDER BY start_ts) AS recovered
        FROM detect_outages
    )
    GROUP BY ALL
) USING (asset_id)
