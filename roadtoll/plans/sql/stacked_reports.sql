WITH reports(report, key1, key2, metrics, amounts) AS (
    SELECT 'severity_by_weather', atm::VARCHAR, NULL::VARCHAR, ['nb_usagers', 'nb_tues', 'pct_tues'],
           [nb_usagers, nb_tues, pct_tues]::DOUBLE[]
    FROM {severity_by_weather}
    UNION ALL
    SELECT 'road_type_profile', catr::VARCHAR, NULL, ['nb_usagers', 'vitesse_max_moy', 'nb_tues', 'pct_route_mouillee'],
           [nb_usagers, vitesse_max_moy, nb_tues, pct_route_mouillee]
    FROM {road_type_profile}
    UNION ALL
    SELECT 'department_ranking', dep, NULL, ['nb_usagers', 'nb_tues', 'nb_blesses_hosp', 'rang_tues', 'pct_cumul_tues'],
           [nb_usagers, nb_tues, nb_blesses_hosp, rang_tues, pct_cumul_tues]
    FROM {department_ranking}
    UNION ALL
    SELECT 'hour_profile', heure::VARCHAR, NULL, ['nb_accidents', 'nb_tues', 'pct_tues', 'rang'],
           [nb_accidents, nb_tues, pct_tues, rang]
    FROM {hour_profile}
    UNION ALL
    SELECT 'weekday_profile', jour_semaine::VARCHAR, NULL, ['nb_accidents', 'nb_tues', 'pct_tues'],
           [nb_accidents, nb_tues, pct_tues]
    FROM {weekday_profile}
    UNION ALL
    SELECT 'weekday_hour_cross', jour_semaine::VARCHAR, heure::VARCHAR, ['nb_accidents', 'nb_tues'],
           [nb_accidents, nb_tues]
    FROM {weekday_hour_cross}
)
SELECT report, key1, key2, unnest(metrics) AS metric, unnest(amounts) AS amount FROM reports
