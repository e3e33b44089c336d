-- uses: source_cells
SELECT table_name, column_name, row_id
FROM source_cells
WHERE value IS NULL AND column_name NOT IN (
    'country', 'end_date', 'billing_period', 'price_gbp', 'installed_at', 'wind_speed_ms',
    'loaded_at'
)
