WITH timed AS (SELECT * FROM {accidents_with_toll} WHERE date_accident IS NOT NULL AND heure IS NOT NULL),
slots AS (
    SELECT dep, (slot // 24 + 1)::INT AS jour_semaine, (slot % 24)::INT AS heure
    FROM (SELECT dep, unnest(range(168)) AS slot FROM (SELECT DISTINCT dep FROM timed))
)
SELECT s.dep, s.jour_semaine, s.heure, count(num_acc) AS n_accidents, count(*) FILTER (n_killed > 0) AS n_fatal,
       (rank() OVER (PARTITION BY s.dep ORDER BY count(num_acc) DESC))::INT AS slot_rank
FROM slots s
LEFT JOIN timed t
       ON t.dep IS NOT DISTINCT FROM s.dep AND dayofweek(t.date_accident) + 1 = s.jour_semaine AND t.heure = s.heure
GROUP BY s.dep, s.jour_semaine, s.heure
