-- uses: source_cells
SELECT table_name, column_name, count(c.column_name) AS row_count,
    row_count - count(value) AS null_count,
    count(DISTINCT if(data_type = 'DOUBLE' AND value = '-0.0', '0.0', value)) AS distinct_count,
    max(length(value)::INT) FILTER (data_type = 'VARCHAR') AS max_length
FROM information_schema.columns LEFT JOIN source_cells c USING (table_name, column_name)
WHERE starts_with(table_name, 'raw_')
GROUP BY table_name, column_name
