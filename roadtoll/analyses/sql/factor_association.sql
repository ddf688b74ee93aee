WITH coded AS (
    SELECT * FROM (
        SELECT grav, unnest(['atm', 'lum', 'agg', 'inter', 'col']) AS factor, unnest([atm, lum, agg, inter, col]) AS code
        FROM {involved_persons}
    ) WHERE code <> -1
),
tests AS (
    SELECT factor, n, count(DISTINCT code) AS r, count(DISTINCT grav) AS c,
           sum(pow(coalesce(observed, 0) - in_row * in_column / n, 2) / (in_row * in_column / n)) AS chi
    FROM (SELECT factor, count(*) AS n FROM coded GROUP BY ALL) totals
    JOIN (SELECT factor, code, count(*) AS in_row FROM coded GROUP BY ALL) row_totals USING (factor)
    JOIN (SELECT factor, grav, count(*) AS in_column FROM coded GROUP BY ALL) column_totals USING (factor)
    LEFT JOIN (SELECT factor, code, grav, count(*) AS observed FROM coded GROUP BY ALL) cells USING (factor, code, grav)
    GROUP BY factor, n
)
SELECT factor, coalesce(n, 0) AS n_persons, CASE WHEN least(r, c) > 1 THEN chi END AS chi_square,
       CASE WHEN least(r, c) > 1 THEN (r - 1) * (c - 1) END AS dof,
       CASE WHEN least(r, c) > 1 THEN sqrt(chi / (n * (least(r, c) - 1))) END AS cramers_v
FROM (SELECT unnest(['atm', 'lum', 'agg', 'inter', 'col']) AS factor) factors LEFT JOIN tests USING (factor)
