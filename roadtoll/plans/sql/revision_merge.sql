WITH deciding AS (
    SELECT * FROM {usable_revisions}
    QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY issued_at DESC, revision_id DESC) = 1
)
SELECT num_acc, dep, date_accident, heure, atm, lum, lat, lon, revision_id FROM deciding WHERE NOT withdrawn
UNION ALL
SELECT num_acc, dep, date_accident, heure, atm, lum, lat, lon, NULL
FROM {silver_accidents} WHERE num_acc NOT IN (SELECT num_acc FROM deciding)
