SELECT fate, count(*) AS n_persons, count(*) FILTER (grav = 2) AS n_killed,
       count(*) / sum(count(*)) OVER () * 100 AS pct_persons
FROM (
    SELECT grav,
           CASE WHEN num_acc IS NULL THEN 'null_key'
                WHEN grav IS NULL OR grav NOT IN (1, 2, 3, 4) THEN 'bad_severity'
                WHEN copy_no > 1 THEN 'duplicate'
                WHEN NOT EXISTS (SELECT 1 FROM accidents WHERE accident_id = num_acc) THEN 'accident_unknown'
                WHEN num_acc NOT IN (SELECT num_acc FROM {silver_accidents}) THEN 'accident_rejected'
                WHEN num_acc NOT IN (SELECT num_acc FROM {silver_roads}) THEN 'reported_without_road'
                ELSE 'reported' END AS fate
    FROM (SELECT num_acc, grav, row_number() OVER (PARTITION BY p) AS copy_no FROM persons p)
)
GROUP BY fate
