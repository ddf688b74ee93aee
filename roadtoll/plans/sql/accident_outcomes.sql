SELECT num_acc, coalesce(n_vehicles, 0) AS n_vehicles, n_persons, n_killed, n_hospitalised, n_light,
       CASE WHEN n_killed > 0 THEN 2 WHEN n_hospitalised > 0 THEN 3 WHEN n_light > 0 THEN 4
            WHEN n_persons > 0 THEN 1 END AS worst_grav
FROM {accidents_with_toll} a
LEFT JOIN (SELECT num_acc, count(*) AS n_vehicles FROM {silver_vehicles} GROUP BY num_acc) v USING (num_acc)
