SELECT a.*, coalesce(n_persons, 0) AS n_persons, coalesce(n_killed, 0) AS n_killed,
       coalesce(n_hospitalised, 0) AS n_hospitalised, coalesce(n_light, 0) AS n_light
FROM {silver_accidents} a
LEFT JOIN (
    SELECT num_acc, count(*) AS n_persons, count(*) FILTER (grav = 2) AS n_killed,
           count(*) FILTER (grav = 3) AS n_hospitalised, count(*) FILTER (grav = 4) AS n_light
    FROM {silver_persons} GROUP BY num_acc
) p USING (num_acc)
