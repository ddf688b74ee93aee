SELECT grouping(dep, catr, atm)::INT AS rolled_up, dep, catr, atm, count(DISTINCT num_acc) AS n_accidents,
       count(*) AS n_persons, count(*) FILTER (grav = 2) AS n_killed
FROM {involved_persons} p LEFT JOIN {silver_roads} r USING (num_acc)
GROUP BY CUBE (dep, catr, atm)
HAVING count(*) > 0
