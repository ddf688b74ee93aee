WITH records(table_name, num_acc, member_id, names, cells) AS (
    SELECT 'accidents', accident_id, NULL::VARCHAR, 'jour mois an hrmn lum dep com agg inter atm col adr lat lon',
           list_value(UNPACK(COLUMNS(* EXCLUDE (accident_id))::VARCHAR))
    FROM accidents
    UNION ALL
    SELECT 'roads', num_acc, NULL, 'catr voie v1 v2 circ nbv vosp prof pr pr1 plan lartpc larrout surf infra situ vma',
           list_value(UNPACK(COLUMNS(* EXCLUDE (num_acc))::VARCHAR))
    FROM roads
    UNION ALL
    SELECT 'vehicles', num_acc, id_vehicule, 'num_veh senc catv obs obsm choc manv motor occutc',
           list_value(UNPACK(COLUMNS(* EXCLUDE (num_acc, id_vehicule))::VARCHAR))
    FROM vehicles WHERE id_vehicule IS NOT NULL
    UNION ALL
    SELECT 'persons', num_acc, id_usager,
           'id_vehicule num_veh place catu grav sexe an_nais trajet secu1 secu2 secu3 locp actp etatp',
           list_value(UNPACK(COLUMNS(* EXCLUDE (num_acc, id_usager))::VARCHAR))
    FROM persons WHERE id_usager IS NOT NULL
),
per_column AS (
    SELECT table_name, num_acc, member_id, i, string_split(names, ' ')[i] AS name, count(*) AS n_rows,
           count(DISTINCT cells) AS n_versions, count(DISTINCT [cells[i]]) AS n_values
    FROM (SELECT *, generate_subscripts(cells, 1) AS i FROM records WHERE num_acc IS NOT NULL)
    GROUP BY table_name, num_acc, member_id, i, name
)
SELECT table_name, num_acc, member_id, n_rows, n_versions, string_agg(name, ',' ORDER BY i) AS differing
FROM per_column WHERE n_values > 1
GROUP BY table_name, num_acc, member_id, n_rows, n_versions
