SELECT num_acc, count(DISTINCT report_id) AS n_persons, count(DISTINCT report_id) FILTER (grav = 2) AS n_killed,
       CASE WHEN bool_or(grav = 2) THEN 2 WHEN bool_or(grav = 3) THEN 3 WHEN bool_or(grav = 4) THEN 4
            WHEN bool_or(grav = 1) THEN 1 END AS worst_grav,
       min(received_at) AS first_received, max(received_at) AS last_received,
       min(received_at) FILTER (grav = 2) AS first_death_received
FROM person_feed WHERE num_acc IS NOT NULL
GROUP BY num_acc
