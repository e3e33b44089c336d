-- uses: regional_wind
SELECT *, quantile_disc(wind_speed_ms, 0.5) OVER (PARTITION BY region, date_trunc('hour', ts))
    AS median_wind_ms
FROM regional_wind
WHERE region IS NOT NULL
QUALIFY round(abs(wind_speed_ms - median_wind_ms), 2) > 3.6
