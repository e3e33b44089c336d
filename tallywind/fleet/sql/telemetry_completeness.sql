-- uses: valid_readings, dim_asset
SELECT date_day, region, count(*) AS expected_assets, count(*) - count(hours) AS silent_assets,
    coalesce(sum(hours), 0)::BIGINT AS reported_hours,
    reported_hours / (24 * expected_assets) AS completeness
FROM (
    SELECT *, unnest((
        SELECT generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY) FROM valid_readings
    ))::DATE AS date_day
    FROM dim_asset
)
LEFT JOIN (
    SELECT asset_id, ts::DATE AS date_day, count(DISTINCT hour(ts)) AS hours
    FROM valid_readings
    GROUP BY ALL
) USING (asset_id, date_day)
WHERE installed_at IS NULL OR installed_at <= date_day
GROUP BY date_day, region
