SELECT dep, count(*) AS nb_accidents, count(*) FILTER (grav = 2) AS nb_tues
FROM {feed_messages}
GROUP BY dep
ORDER BY nb_accidents DESC, dep NULLS FIRST
