SELECT * FROM {department_road_counts}
