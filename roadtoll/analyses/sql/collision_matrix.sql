SELECT catv_a, catv_b, count(*) AS n_accidents, count(*) FILTER (a.n_killed > 0) AS n_fatal,
       sum(a.n_killed)::BIGINT AS n_killed, sum(a.n_hospitalised)::BIGINT AS n_hospitalised
FROM {accidents_with_toll} a
JOIN (
    SELECT num_acc, min(catv) AS catv_a, max(catv) AS catv_b FROM {silver_vehicles}
    GROUP BY num_acc HAVING count(*) = 2 AND count(catv) = 2
) pairs USING (num_acc)
GROUP BY catv_a, catv_b
