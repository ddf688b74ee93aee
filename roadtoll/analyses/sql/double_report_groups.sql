WITH RECURSIVE timed AS (
    SELECT num_acc, (date_accident - DATE '1970-01-01') * 1440 + heure * 60 + TRY_CAST(right(hrmn, 2) AS INT) AS minute
    FROM {located_accidents} WHERE date_accident IS NOT NULL AND regexp_full_match(hrmn, '[0-9]?[0-9]:[0-5][0-9]')
),
links AS MATERIALIZED (
    SELECT one, other FROM {nearby_pairs} pairs JOIN timed a ON a.num_acc = one JOIN timed b ON b.num_acc = other
    WHERE metres <= 100 AND abs(a.minute - b.minute) <= 10
),
reached(num_acc, origin) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, origin FROM reached JOIN links ON one = num_acc WHERE other > origin
)
SELECT num_acc, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY num_acc
