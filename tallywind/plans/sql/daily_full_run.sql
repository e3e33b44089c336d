-- uses: land_bronze, build_warehouse
SELECT 'land' AS task, table_name, 'landed' AS status, row_count FROM land_bronze
UNION ALL SELECT 'build', model, status, row_count FROM build_warehouse
