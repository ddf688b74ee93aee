SELECT atm, count(*) AS nb_usagers, count(*) FILTER (grav = 2) AS nb_tues,
       round((nb_tues / nb_usagers * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct_tues
FROM {involved_persons}
GROUP BY atm
ORDER BY pct_tues DESC, atm NULLS FIRST
