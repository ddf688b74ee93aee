SELECT window_start, count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (NOT late AND grav = 2) AS n_killed,
       count(*) FILTER (late) AS n_late
FROM (
    SELECT grav, date_accident + to_hours(heure) AS window_start, received_at > window_start + INTERVAL 25 HOURS AS late
    FROM person_feed WHERE date_accident IS NOT NULL AND heure BETWEEN 0 AND 23
)
GROUP BY window_start
