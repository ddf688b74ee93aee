SELECT table_name, column_name, value,
       CASE WHEN column_name NOT IN ('hrmn', 'dep', 'com', 'adr', 'lat', 'lon', 'voie', 'v2', 'pr', 'pr1',
                                     'id_vehicule', 'num_veh', 'id_usager')
            THEN TRY_CAST(value AS BIGINT) END AS number
FROM (
    SELECT 'accidents' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM accidents)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'roads', * FROM (SELECT COLUMNS(*)::VARCHAR FROM roads)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'vehicles', * FROM (SELECT COLUMNS(*)::VARCHAR FROM vehicles)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'persons', * FROM (SELECT COLUMNS(*)::VARCHAR FROM persons)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
