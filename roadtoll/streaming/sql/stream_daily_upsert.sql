SELECT dep, date_accident, count(*) AS n_persons, count(*) FILTER (grav = 2) AS n_killed,
       count(*) FILTER (grav = 3) AS n_hospitalised, max(received_at) AS last_received
FROM {feed_messages}
GROUP BY dep, date_accident
