WITH cleaned AS (
    -- Each revision is cleaned as an accident of its own, with its revision id for a number.
    WITH accidents AS (SELECT * REPLACE (revision_id AS accident_id) FROM accident_revisions WHERE NOT withdrawn)
    SELECT num_acc AS cleaned_id, dep, date_accident, heure, atm, lum, lat, lon FROM {silver_accidents}
)
SELECT * EXCLUDE (cleaned_id)
FROM (SELECT DISTINCT accident_id AS num_acc, revision_id, issued_at, withdrawn FROM accident_revisions) r
LEFT JOIN cleaned ON cleaned_id = revision_id
WHERE num_acc IS NOT NULL AND (withdrawn OR cleaned_id IS NOT NULL)
