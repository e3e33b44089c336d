-- uses: current_incidents
FROM current_incidents
