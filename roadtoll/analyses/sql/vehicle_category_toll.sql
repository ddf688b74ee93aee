WITH wide AS {person_wide_table}
SELECT involved.catv, count(DISTINCT num_acc) AS n_accidents,
       count(grav) FILTER (dead.catv IS NOT DISTINCT FROM involved.catv AND catu IS DISTINCT FROM 3) AS n_occupants_killed,
       count(grav) FILTER (dead.catv IS NOT DISTINCT FROM involved.catv AND catu = 3) AS n_pedestrians_killed,
       count(grav) FILTER (dead.catv IS DISTINCT FROM involved.catv) AS n_others_killed
FROM (SELECT DISTINCT num_acc, catv FROM wide) involved
LEFT JOIN (SELECT * FROM wide WHERE grav = 2) dead USING (num_acc)
GROUP BY involved.catv
