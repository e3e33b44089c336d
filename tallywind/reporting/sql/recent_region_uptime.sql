-- uses: mart_uptime_region_daily
FROM mart_uptime_region_daily
WHERE region IS NOT NULL
QUALIFY max(date_day) OVER () - date_day <= 60
