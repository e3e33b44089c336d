-- uses: detect_outages
SELECT printf('I%08d', row_number() OVER (ORDER BY asset_id, start_ts)) AS incident_id, *,
    CASE WHEN duration_hours <= 2 THEN 'low' WHEN duration_hours <= 6 THEN 'medium' ELSE 'high' END
        AS severity,
    NULL::VARCHAR AS cause
FROM detect_outages
