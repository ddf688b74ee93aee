SELECT dep, atm, count(*) FILTER (NOT revised) AS n_persons_before,
       count(*) FILTER (NOT revised AND grav = 2) AS n_killed_before,
       count(*) FILTER (revised) AS n_persons_after, count(*) FILTER (revised AND grav = 2) AS n_killed_after
FROM (
    SELECT num_acc, dep, atm, false AS revised FROM {silver_accidents}
    UNION ALL SELECT num_acc, dep, atm, true FROM {revision_merge}
) a
JOIN {silver_persons} p USING (num_acc)
GROUP BY dep, atm
