SELECT heure, count(*) AS nb_accidents, count(*) FILTER (grav = 2) AS nb_tues,
       round((nb_tues / nb_accidents * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct_tues,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS rang
FROM {involved_persons}
GROUP BY heure
ORDER BY heure NULLS FIRST
