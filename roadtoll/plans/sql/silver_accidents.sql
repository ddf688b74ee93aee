WITH timed AS (
    SELECT *, TRY_CAST(regexp_extract(hrmn, '^ *([+-]?[0-9]+) *(:|$)', 1) AS INT) AS heure FROM accidents
)
SELECT accident_id AS num_acc, jour, mois, an, hrmn, lum, nullif(dep, '') AS dep, com, agg, inter, atm, col, adr,
       CASE WHEN regexp_full_match(lat, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+) *')
            THEN TRY_CAST(replace(lat, ',', '.') AS FLOAT) END AS lat,
       CASE WHEN regexp_full_match(lon, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+) *')
            THEN TRY_CAST(replace(lon, ',', '.') AS FLOAT) END AS lon,
       heure,
       CASE WHEN an BETWEEN 1000 AND 9999 AND mois BETWEEN 1 AND 12 AND jour BETWEEN 1 AND 31
            THEN TRY_CAST(an || '-' || mois || '-' || jour AS DATE) END AS date_accident
FROM (
    SELECT * FROM timed
    WHERE accident_id IS NOT NULL AND (heure IS NULL OR heure BETWEEN 0 AND 23)
    QUALIFY row_number() OVER (
        PARTITION BY accident_id ORDER BY jour, mois, an, hrmn, lum, dep, com, agg, inter, atm, col, adr, lat, lon
    ) = 1
)
