-- uses: source_cells
SELECT table_name, column_name, row_id, TRY_CAST(value AS DOUBLE) AS bad_value
FROM source_cells
WHERE column_name IN ('price_gbp', 'capacity_kw', 'duration_hours', 'wind_speed_ms')
    AND bad_value < 0
