WITH streets AS (
    SELECT com, regexp_replace(trim(regexp_replace(lower(adr), '[ \x{A0}]+', ' ', 'g'), ' '), '^[0-9]+ ', '') AS street,
           count(DISTINCT num_acc) AS n_accidents, count(*) FILTER (grav IN (2, 3)) AS n_serious
    FROM {involved_persons} GROUP BY com, street
)
SELECT *, rank() OVER (ORDER BY n_serious DESC) AS national_rank,
       rank() OVER (PARTITION BY com ORDER BY n_serious DESC) AS commune_rank,
       sum(n_serious) OVER (ORDER BY n_serious DESC, com, street) / nullif(sum(n_serious) OVER (), 0) * 100
           AS pct_cumulative
FROM streets WHERE com <> '' AND street <> ''
