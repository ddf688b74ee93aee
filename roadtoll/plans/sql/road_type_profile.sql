SELECT catr, count(*) AS nb_usagers,
       round((sum(vma)::DOUBLE / count(vma))::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS vitesse_max_moy,
       count(*) FILTER (grav = 2) AS nb_tues,
       round((count(*) FILTER (surf = 2) / count(*) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct_route_mouillee
FROM {involved_persons} p JOIN {silver_roads} r USING (num_acc)
GROUP BY catr
ORDER BY nb_tues DESC, catr NULLS FIRST
