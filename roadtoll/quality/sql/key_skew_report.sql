SELECT key_name, (row_number() OVER (PARTITION BY key_name ORDER BY n_rows DESC, number, value))::INT AS row_no,
       value AS key_value, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY key_name) * 100 AS pct_rows,
       n_rows / avg(n_rows) OVER (PARTITION BY key_name) AS times_mean
FROM (SELECT table_name || '.' || column_name AS key_name, value, number, count(*) AS n_rows FROM {raw_cells} GROUP BY ALL)
WHERE key_name IN ('accidents.dep', 'accidents.accident_id', 'roads.num_acc', 'vehicles.num_acc', 'persons.num_acc')
QUALIFY row_no <= 10
