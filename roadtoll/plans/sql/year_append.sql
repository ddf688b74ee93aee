WITH new_accidents AS (WITH accidents AS {delivered_accidents} SELECT * FROM {silver_accidents}),
new_persons AS (WITH persons AS {delivered_persons} SELECT * FROM {silver_persons}),
all_accidents AS (
    SELECT *, true AS delivered FROM new_accidents
    UNION ALL SELECT *, false FROM {silver_accidents} WHERE num_acc NOT IN (SELECT num_acc FROM new_accidents)
),
all_persons AS (
    SELECT * FROM new_persons
    UNION ALL SELECT * FROM {silver_persons} WHERE num_acc NOT IN (SELECT num_acc FROM new_persons)
)
SELECT year(date_accident)::INT AS accident_year, count(DISTINCT num_acc) AS n_accidents,
       count(DISTINCT num_acc) FILTER (delivered) AS n_delivered, count(grav) AS n_persons,
       count(*) FILTER (grav = 2) AS n_killed
FROM all_accidents LEFT JOIN all_persons USING (num_acc)
GROUP BY accident_year
