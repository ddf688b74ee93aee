SELECT factor, p.code, code_label, count(*) FILTER (grav = 1) AS n_unhurt, count(*) FILTER (grav = 2) AS n_killed,
       count(*) FILTER (grav = 3) AS n_hospitalised, count(*) FILTER (grav = 4) AS n_light,
       n_killed / count(*) * 100 AS pct_killed
FROM (
    SELECT grav, unnest(['lum', 'agg', 'atm', 'col', 'catr', 'surf', 'catv', 'catu', 'sexe', 'secu1']) AS factor,
           unnest([lum, agg, atm, col, catr, surf, catv, catu, sexe, secu1]) AS code
    FROM {person_wide_table}
) p
LEFT JOIN code_labels l ON l.field_name = p.factor AND l.code = p.code
GROUP BY factor, p.code, code_label
