WITH accidents AS {delivered_accidents}, roads AS {delivered_roads}, vehicles AS {delivered_vehicles},
persons AS {delivered_persons},
analyses(report, key1, key2, metrics, amounts) AS (
    SELECT 'department_road_counts', dep, catr::VARCHAR, ['count'], ["count"]::DOUBLE[] FROM {department_road_counts}
    UNION ALL
    SELECT 'department_weather_mean', dep, atm::VARCHAR, ['nb', 'grav_moy'], [nb, grav_moy] FROM {department_weather_mean}
    UNION ALL
    SELECT 'vehicle_category_toll', catv::VARCHAR, NULL,
           ['n_accidents', 'n_occupants_killed', 'n_pedestrians_killed', 'n_others_killed'],
           [n_accidents, n_occupants_killed, n_pedestrians_killed, n_others_killed]
    FROM {vehicle_category_toll}
)
SELECT report, key1, key2, unnest(metrics) AS metric, unnest(amounts) AS amount FROM analyses
