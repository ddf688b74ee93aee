WITH one_row_per_vehicle AS (
    SELECT * FROM {silver_vehicles}
    QUALIFY row_number() OVER (
        PARTITION BY num_acc, id_vehicule ORDER BY num_veh, senc, catv, obs, obsm, choc, manv, motor, occutc
    ) = 1
)
SELECT num_acc, id_usager, id_vehicule, catu, grav, sexe,
       (CASE WHEN year(date_accident) - an_nais BETWEEN 0 AND 110 THEN year(date_accident) - an_nais END)::INT AS age,
       secu1, dep, date_accident, heure, lum, agg, atm, col, catr, surf, vma, catv, obs
FROM {involved_persons} p
LEFT JOIN {silver_roads} r USING (num_acc)
LEFT JOIN one_row_per_vehicle v USING (num_acc, id_vehicule)
