SELECT num_acc, (row_number() OVER in_order)::INT AS version_no, revision_id, issued_at AS valid_from,
       lead(issued_at) OVER in_order AS valid_to, withdrawn, dep, date_accident, heure, atm
FROM (
    SELECT num_acc, revision_id, issued_at, withdrawn, dep, date_accident, heure, atm FROM {usable_revisions}
    UNION ALL SELECT num_acc, NULL, NULL, false, dep, date_accident, heure, atm FROM {silver_accidents}
)
WINDOW in_order AS (PARTITION BY num_acc ORDER BY issued_at NULLS FIRST, revision_id)
