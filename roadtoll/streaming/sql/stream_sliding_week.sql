SELECT region_code, week_end, count(*) AS n_persons, count(*) FILTER (grav = 2) AS n_killed,
       count(*) FILTER (grav = 3) AS n_hospitalised
FROM (SELECT *, date_accident + unnest(range(7))::INT AS week_end FROM person_feed WHERE date_accident IS NOT NULL) f
LEFT JOIN departments USING (dep)
GROUP BY region_code, week_end
