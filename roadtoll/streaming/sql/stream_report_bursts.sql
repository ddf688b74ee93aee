SELECT num_acc, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS n_messages,
       count(*) FILTER (grav = 2) AS n_killed
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY num_acc ORDER BY received_at) AS burst
    FROM (
        SELECT *, received_at > lag(received_at) OVER (PARTITION BY num_acc ORDER BY received_at) + INTERVAL 30 MINUTES
                      AS after_silence
        FROM person_feed WHERE num_acc IS NOT NULL
    )
)
GROUP BY num_acc, burst
