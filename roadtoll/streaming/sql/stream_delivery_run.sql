WITH accidents AS {delivered_accidents}, persons AS {delivered_persons}
SELECT dep, atm, count(DISTINCT num_acc) AS n_accidents, count(*) AS n_persons, count(*) FILTER (grav = 2) AS n_killed
FROM {involved_persons} GROUP BY dep, atm
