WITH coordinates AS (
    SELECT dep, 'lat' AS field_name, lat AS text, 90 AS bound FROM accidents
    UNION ALL SELECT dep, 'lon', lon, 180 FROM accidents
),
fields(dep, field_name, missing, in_range) AS (
    SELECT dep, 'heure', coalesce(hrmn, '') = '',
           TRY_CAST(regexp_extract(hrmn, '^ *([+-]?[0-9]+) *(:|$)', 1) AS INT) BETWEEN 0 AND 23
    FROM accidents
    UNION ALL
    SELECT dep, 'date_accident', an IS NULL OR mois IS NULL OR jour IS NULL,
           CASE WHEN an BETWEEN 1000 AND 9999 AND mois BETWEEN 1 AND 12 AND jour BETWEEN 1 AND 31
                     AND TRY_CAST(an || '-' || mois || '-' || jour AS DATE) IS NOT NULL THEN true END
    FROM accidents
    UNION ALL
    SELECT dep, field_name, coalesce(text, '') = '',
           CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+) *')
                THEN abs(TRY_CAST(replace(text, ',', '.') AS FLOAT)) <= bound END
    FROM coordinates
)
SELECT dep, field_name, count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (NOT missing AND in_range IS NULL) AS n_unreadable,
       count(*) FILTER (NOT in_range) AS n_out_of_range, count(*) FILTER (in_range) AS n_valid
FROM fields
GROUP BY dep, field_name
