-- uses: monthly_revenue, recent_dau, list_regions, recent_region_uptime
SELECT panel, NULL::VARCHAR AS region, month_start AS date_day, value::DOUBLE AS value
FROM monthly_revenue UNPIVOT INCLUDE NULLS (value FOR panel IN (COLUMNS(* EXCLUDE (month_start))))
UNION ALL SELECT 'dau', NULL, date_day, dau FROM recent_dau
UNION ALL SELECT 'regions', region, NULL, NULL FROM list_regions
UNION ALL SELECT 'uptime', region, date_day, avg_uptime_pct
FROM recent_region_uptime
WHERE region = (SELECT min(region) FROM list_regions)
