SELECT 'silver_accidents' AS table_name, count(*) AS n_rows, NULL::BIGINT AS n_killed FROM {silver_accidents}
UNION ALL SELECT 'silver_roads', count(*), NULL FROM {silver_roads}
UNION ALL SELECT 'silver_vehicles', count(*), NULL FROM {silver_vehicles}
UNION ALL SELECT 'silver_persons', count(*), NULL FROM {silver_persons}
UNION ALL SELECT 'severity_by_weather', count(*), coalesce(sum(nb_tues), 0)::BIGINT FROM {severity_by_weather}
UNION ALL SELECT 'road_type_profile', count(*), coalesce(sum(nb_tues), 0)::BIGINT FROM {road_type_profile}
UNION ALL SELECT 'department_ranking', count(*), coalesce(sum(nb_tues), 0)::BIGINT FROM {department_ranking}
UNION ALL SELECT 'hour_profile', count(*), coalesce(sum(nb_tues), 0)::BIGINT FROM {hour_profile}
UNION ALL SELECT 'weekday_profile', count(*), coalesce(sum(nb_tues), 0)::BIGINT FROM {weekday_profile}
UNION ALL SELECT 'weekday_hour_cross', count(*), coalesce(sum(nb_tues), 0)::BIGINT FROM {weekday_hour_cross}
