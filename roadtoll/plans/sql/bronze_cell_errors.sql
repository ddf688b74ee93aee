SELECT kind, column_name, count(*) FILTER (state = 'valid') AS n_valid, count(*) FILTER (state = 'empty') AS n_empty,
       count(*) FILTER (state = 'padded') AS n_padded, count(*) FILTER (state = 'unreadable') AS n_unreadable
FROM {delivered_columns} layout LEFT JOIN {delivered_cells} cells USING (kind, position, column_name)
WHERE column_name <> '-'
GROUP BY kind, column_name
