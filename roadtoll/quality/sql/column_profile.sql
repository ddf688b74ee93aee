WITH raw_columns AS (
    SELECT 'accidents' AS table_name, column_name FROM (DESCRIBE accidents)
    UNION ALL SELECT 'roads', column_name FROM (DESCRIBE roads)
    UNION ALL SELECT 'vehicles', column_name FROM (DESCRIBE vehicles)
    UNION ALL SELECT 'persons', column_name FROM (DESCRIBE persons)
),
counts AS (SELECT table_name, column_name, value, number, count(*) AS n FROM {raw_cells} GROUP BY ALL)
SELECT table_name, column_name, coalesce(max(n) FILTER (value IS NULL), 0) AS n_null, count(value) AS n_distinct,
       coalesce(min(number)::VARCHAR, min(value)) AS min_value, coalesce(max(number)::VARCHAR, max(value)) AS max_value,
       first(value ORDER BY n DESC, number, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM raw_columns LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name
