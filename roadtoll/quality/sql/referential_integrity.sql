WITH a AS {silver_accidents}, r AS {silver_roads}, v AS {silver_vehicles}, p AS {silver_persons}
SELECT finding, num_acc, count(*) AS n_rows
FROM (
    SELECT 'accident_without_road' AS finding, num_acc FROM a ANTI JOIN r USING (num_acc)
    UNION ALL SELECT 'accident_without_vehicle', num_acc FROM a ANTI JOIN v USING (num_acc)
    UNION ALL SELECT 'accident_without_person', num_acc FROM a ANTI JOIN p USING (num_acc)
    UNION ALL SELECT 'road_without_accident', num_acc FROM r ANTI JOIN a USING (num_acc)
    UNION ALL SELECT 'vehicle_without_accident', num_acc FROM v ANTI JOIN a USING (num_acc)
    UNION ALL SELECT 'person_without_accident', num_acc FROM p ANTI JOIN a USING (num_acc)
    UNION ALL SELECT 'person_without_vehicle', num_acc FROM p ANTI JOIN v USING (num_acc, id_vehicule)
)
GROUP BY finding, num_acc
