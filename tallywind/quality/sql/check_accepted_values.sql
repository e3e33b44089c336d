-- uses: source_cells, accepted_values
SELECT table_name, column_name,
    CASE column_name
        WHEN 'event_type' THEN regexp_replace(lower(value), '^\p{Zs}+|\p{Zs}+$', '', 'g')
        ELSE lower(value)
    END AS bad_value,
    count(*) AS n
FROM source_cells JOIN accepted_values USING (column_name)
WHERE NOT list_contains(accepted, bad_value)
GROUP BY ALL
