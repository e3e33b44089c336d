-- uses: recent_region_uptime
SELECT date_day, avg_uptime_pct FROM recent_region_uptime WHERE region = 'north_sea'
