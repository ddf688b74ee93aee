SELECT atm, count(*) AS n_persons, count(*) FILTER (grav = 2) AS n_killed, fsum(rate) AS expected_killed,
       n_killed / nullif(expected_killed, 0) AS risk_ratio
FROM (
    SELECT atm, grav, avg((grav = 2)::INT) OVER (PARTITION BY catr, agg, lum) AS rate
    FROM {involved_persons} p LEFT JOIN {silver_roads} r USING (num_acc)
)
GROUP BY atm
