WITH live AS (
    SELECT dep, count(*) AS n, count(*) FILTER (grav = 2) AS killed
    FROM {feed_messages} WHERE num_acc IS NOT NULL AND grav IN (1, 2, 3, 4) GROUP BY dep
)
SELECT coalesce(h.dep, live.dep) AS dep, coalesce(nb_usagers, 0) + coalesce(n, 0) AS n_persons,
       coalesce(nb_tues, 0) + coalesce(killed, 0) AS n_killed, coalesce(killed, 0) AS n_killed_live,
       (rank() OVER (ORDER BY n_killed DESC))::INT AS rank_now, rang_tues AS rank_before
FROM {department_ranking} h FULL JOIN live ON live.dep IS NOT DISTINCT FROM h.dep
