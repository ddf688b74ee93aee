WITH RECURSIVE cells AS MATERIALIZED (
    SELECT [dep, catr::VARCHAR, atm::VARCHAR, lum::VARCHAR] AS levels, count(*) AS n, count(*) FILTER (grav = 2) AS killed
    FROM {involved_persons} p LEFT JOIN {silver_roads} r USING (num_acc) GROUP BY dep, catr, atm, lum
),
fit(step, levels, n, killed, rate, multipliers) AS (
    SELECT 0, levels, n, killed, sum(killed) OVER () / sum(n) OVER (), [1, 1, 1, 1]::DOUBLE[] FROM cells
    UNION ALL
    SELECT step + 1, levels, n, killed, rate,
           list_transform(multipliers, lambda m, i: if(i = step % 4 + 1, m * correction, m))
    FROM (
        SELECT *, coalesce(sum(killed) OVER same_level
                           / nullif(sum(n * rate * list_product(multipliers)) OVER same_level, 0), 0) AS correction
        FROM fit WHERE step < 40
        WINDOW same_level AS (PARTITION BY levels[step % 4 + 1])
    )
)
SELECT factor, factor_level, sum(n)::BIGINT AS n_persons, sum(killed)::BIGINT AS n_killed, max(m) AS multiplier
FROM (
    SELECT unnest(['dep', 'catr', 'atm', 'lum']) AS factor, unnest(levels) AS factor_level, unnest(multipliers) AS m,
           n, killed
    FROM fit WHERE step = 40
)
GROUP BY factor, factor_level
