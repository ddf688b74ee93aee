SELECT table_name, num_acc, CASE WHEN num_acc IS NULL THEN 'null_key' ELSE fault END AS fault
FROM (
    SELECT 'accidents' AS table_name, accident_id AS num_acc,
           CASE WHEN TRY_CAST(regexp_extract(hrmn, '^ *([+-]?[0-9]+) *(:|$)', 1) AS INT) NOT BETWEEN 0 AND 23
                THEN 'bad_hour' END AS fault
    FROM accidents
    UNION ALL SELECT 'roads', num_acc, NULL FROM roads
    UNION ALL SELECT 'vehicles', num_acc, NULL FROM vehicles
    UNION ALL SELECT 'persons', num_acc, if(grav IN (1, 2, 3, 4), NULL, 'bad_severity') FROM persons
)
