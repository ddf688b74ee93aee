SELECT (row_number() OVER (ORDER BY nb_tues DESC, dep))::INT AS row_no, dep, nb_usagers, nb_tues,
       nb_tues / nullif(sum(nb_tues) OVER (), 0) * 100 AS pct_of_deaths
FROM {department_ranking}
ORDER BY row_no
LIMIT 10
