SELECT (dayofweek(date_accident) + 1)::INT AS jour_semaine, count(*) AS nb_accidents,
       count(*) FILTER (grav = 2) AS nb_tues,
       round((nb_tues / nb_accidents * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct_tues
FROM {involved_persons}
GROUP BY jour_semaine
ORDER BY jour_semaine NULLS FIRST
