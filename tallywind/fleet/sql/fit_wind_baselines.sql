-- uses: regional_wind
SELECT region, count(*) AS readings, max(baseline) AS baseline_ms, max(amplitude) AS amplitude_ms,
    sqrt(avg((wind_speed_ms - baseline - amplitude * sine) ** 2)) AS rmse_ms
FROM (
    SELECT *, regr_intercept(wind_speed_ms, sine) OVER (PARTITION BY region) AS baseline,
        regr_slope(wind_speed_ms, sine) OVER (PARTITION BY region) AS amplitude
    FROM (SELECT *, sin(2 * pi() * hour(ts) / 24) AS sine FROM regional_wind)
)
GROUP BY region
HAVING count(DISTINCT hour(ts)) >= 3
