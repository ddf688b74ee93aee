WITH years AS (
    SELECT dep, year(date_accident)::INT AS accident_year, count(*) AS n_accidents, sum(n_killed)::BIGINT AS n_killed
    FROM {accidents_with_toll} WHERE date_accident IS NOT NULL GROUP BY dep, accident_year
)
SELECT y.*, b.n_killed AS n_killed_before, (y.n_killed - b.n_killed) / nullif(b.n_killed, 0) * 100 AS pct_change,
       (rank() OVER (PARTITION BY y.accident_year ORDER BY y.n_killed DESC))::INT AS year_rank
FROM years y LEFT JOIN years b ON b.dep IS NOT DISTINCT FROM y.dep AND b.accident_year = y.accident_year - 1
