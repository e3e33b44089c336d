-- uses: valid_readings, dim_asset
SELECT date_day, region, sum(kwh) AS potential_kwh, sum(kwh * (1 - is_up)) AS lost_kwh,
    1 - lost_kwh / nullif(potential_kwh, 0) AS energy_availability
FROM (
    SELECT *, capacity_kw * output * count(DISTINCT hour(ts)) OVER asset_day
        / nullif(count(output) OVER asset_day, 0) AS kwh
    FROM (
        SELECT *, ts::DATE AS date_day,
            CASE
                WHEN wind_speed_ms BETWEEN 3 AND 12 THEN (wind_speed_ms ** 3 - 27) / (1728 - 27)
                WHEN wind_speed_ms BETWEEN 12 AND 25 THEN 1
                WHEN wind_speed_ms BETWEEN 0 AND 75 THEN 0
            END AS output
        FROM valid_readings JOIN dim_asset USING (asset_id)
        WHERE asset_type = 'turbine' AND capacity_kw > 0
    )
    WINDOW asset_day AS (PARTITION BY asset_id, date_day)
)
GROUP BY date_day, region
