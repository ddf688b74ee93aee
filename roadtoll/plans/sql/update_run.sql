-- The raw tables as they would be with the new rows in place of the old, under the reports' own statements.
WITH complete_lines AS (
    SELECT * FROM delivery_lines
    WHERE delivery_id IN (SELECT delivery_id FROM {delivered_fields} GROUP BY ALL HAVING count(DISTINCT kind) = 4)
), new_accidents AS (
    WITH delivery_lines AS (FROM complete_lines), accidents AS {delivered_accidents}
    SELECT * FROM accidents WHERE accident_id IN (SELECT num_acc FROM {silver_accidents})
), new_roads AS (
    WITH delivery_lines AS (FROM complete_lines) FROM {delivered_roads}
), new_vehicles AS (
    WITH delivery_lines AS (FROM complete_lines) FROM {delivered_vehicles}
), new_persons AS (
    WITH delivery_lines AS (FROM complete_lines), persons AS {delivered_persons} FROM {silver_persons}
), deciding AS (
    SELECT * FROM accident_revisions WHERE revision_id IN (
        SELECT revision_id FROM {usable_revisions}
        QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY issued_at DESC, revision_id DESC) = 1
    )
), all_accidents AS (
    FROM (FROM accidents ANTI JOIN new_accidents USING (accident_id) UNION ALL FROM new_accidents)
    ANTI JOIN deciding USING (accident_id)
    UNION ALL
    SELECT * EXCLUDE (revision_id, issued_at, withdrawn) FROM deciding WHERE NOT withdrawn
),
all_roads AS (FROM roads ANTI JOIN new_roads USING (num_acc) UNION ALL FROM new_roads),
all_vehicles AS (FROM vehicles ANTI JOIN new_vehicles USING (num_acc) UNION ALL FROM new_vehicles),
all_persons AS (FROM persons ANTI JOIN new_persons USING (num_acc) UNION ALL FROM new_persons)
SELECT * FROM (
    WITH accidents AS (FROM all_accidents), roads AS (FROM all_roads), vehicles AS (FROM all_vehicles),
    persons AS (FROM all_persons)
    SELECT * FROM {stacked_reports}
    UNION ALL SELECT 'silver_accidents', NULL, NULL, 'n_rows', count(*) FROM {silver_accidents}
    UNION ALL SELECT 'silver_roads', NULL, NULL, 'n_rows', count(*) FROM {silver_roads}
    UNION ALL SELECT 'silver_vehicles', NULL, NULL, 'n_rows', count(*) FROM {silver_vehicles}
    UNION ALL SELECT 'silver_persons', NULL, NULL, 'n_rows', count(*) FROM {silver_persons}
)
