SELECT *, (rank() OVER (ORDER BY nb_tues DESC))::INT AS rang_tues,
       round((sum(nb_tues) OVER (ORDER BY nb_tues DESC, dep) / nullif(sum(nb_tues) OVER (), 0) * 100)
             ::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct_cumul_tues
FROM (
    SELECT dep, count(*) AS nb_usagers, count(*) FILTER (grav = 2) AS nb_tues,
           count(*) FILTER (grav = 3) AS nb_blesses_hosp
    FROM {involved_persons} GROUP BY dep
)
ORDER BY nb_tues DESC, dep
