WITH dated AS (SELECT num_acc, date_accident FROM {located_accidents} WHERE date_accident IS NOT NULL),
forerunners AS (
    SELECT one, other, a.date_accident - b.date_accident AS days
    FROM {nearby_pairs} pairs JOIN dated a ON a.num_acc = one JOIN dated b ON b.num_acc = other
    WHERE metres <= 100 AND days BETWEEN 1 AND 365
)
SELECT num_acc, count(other) AS n_forerunners, first(other ORDER BY days, other) AS last_forerunner,
       min(days)::INT AS days_since
FROM dated LEFT JOIN forerunners ON one = num_acc
GROUP BY num_acc
