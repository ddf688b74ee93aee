WITH coded(kind, field_name) AS (
    SELECT 'accidents', unnest(['lum', 'agg', 'inter', 'atm', 'col'])
    UNION ALL SELECT 'roads', unnest(['catr', 'surf'])
    UNION ALL SELECT 'vehicles', 'catv'
    UNION ALL SELECT 'persons', unnest(['catu', 'grav', 'sexe', 'secu1'])
),
usual AS (
    SELECT field_name, number AS code, count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS share,
           count(*) OVER (PARTITION BY field_name) AS n_codes
    FROM {raw_cells} cells JOIN coded ON kind = table_name AND field_name = column_name
    GROUP BY field_name, code
),
found AS (
    SELECT delivery_id, field_name, if(state = 'valid', number, NULL) AS code, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY delivery_id, field_name) AS share
    FROM {delivered_cells} cells JOIN coded ON coded.kind = cells.kind AND field_name = column_name
    GROUP BY delivery_id, field_name, code
)
SELECT delivery_id, f.field_name, sum(n)::BIGINT AS n_rows, count(*) FILTER (u.share IS NULL) AS n_new_codes,
       sum(greatest(f.share - coalesce(u.share, 0), 0)) AS distance,
       sqrt((coalesce(max(n_codes), 0) * ln(2) - ln(0.001)) / (2 * n_rows)) AS chance_limit,
       distance > chance_limit AS drifted
FROM found f LEFT JOIN usual u ON u.field_name = f.field_name AND u.code IS NOT DISTINCT FROM f.code
GROUP BY delivery_id, f.field_name
