SELECT (dayofweek(date_accident) + 1)::INT AS jour_semaine, heure, count(*) AS nb_accidents,
       count(*) FILTER (grav = 2) AS nb_tues
FROM {involved_persons}
GROUP BY jour_semaine, heure
ORDER BY jour_semaine NULLS FIRST, heure NULLS FIRST
