-- uses: detect_outages
FROM detect_outages WHERE duration_hours >= 2
