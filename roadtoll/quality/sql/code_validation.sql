WITH cells(num_acc, field_name, code) AS (
    SELECT accident_id, unnest(['lum', 'agg', 'inter', 'atm', 'col']), unnest([lum, agg, inter, atm, col]) FROM accidents
    UNION ALL SELECT num_acc, unnest(['catr', 'surf']), unnest([catr, surf]) FROM roads
    UNION ALL SELECT num_acc, 'catv', catv FROM vehicles
    UNION ALL SELECT num_acc, unnest(['catu', 'grav', 'sexe', 'secu1']), unnest([catu, grav, sexe, secu1]) FROM persons
),
counts AS (
    SELECT field_name, code, count(*) AS n_rows, count(DISTINCT num_acc) AS n_accidents,
           count(*) / sum(count(*)) OVER (PARTITION BY field_name) * 100 AS pct_rows
    FROM cells GROUP BY field_name, code
)
SELECT * FROM counts ANTI JOIN code_labels USING (field_name, code)
