SELECT delivery_id, kind, position, column_name, f[position] AS text,
       TRY_CAST(regexp_extract(f[position], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS number,
       CASE WHEN text IS NULL THEN 'empty'
            WHEN column_name = '-' THEN 'valid'
            WHEN number IS NULL OR (position > 1 AND TRY_CAST(number AS INT) IS NULL) THEN 'unreadable'
            WHEN contains(text, ' ') THEN 'padded'
            ELSE 'valid' END AS state
FROM {delivered_fields} lines JOIN {delivered_columns} layout USING (kind)
