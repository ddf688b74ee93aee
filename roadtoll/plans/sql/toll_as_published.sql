WITH versions AS MATERIALIZED (
    SELECT year(date_accident)::INT AS accident_year, date_trunc('month', valid_from)::DATE AS first_month,
           date_trunc('month', valid_to)::DATE AS end_month, coalesce(killed, 0) AS killed
    FROM {revision_history} v
    LEFT JOIN (SELECT num_acc, count(*) AS killed FROM {silver_persons} WHERE grav = 2 GROUP BY ALL) k USING (num_acc)
    WHERE date_accident IS NOT NULL
),
months AS (
    SELECT accident_year, first_month AS as_of_month FROM versions
    UNION SELECT accident_year, end_month FROM versions WHERE end_month IS NOT NULL
),
tolls AS (
    SELECT accident_year, as_of_month, count(*) FILTER (valid) AS n_accidents,
           coalesce(sum(killed) FILTER (valid), 0)::BIGINT AS n_killed
    FROM (
        SELECT *, (first_month IS NULL OR first_month <= as_of_month)
                  AND coalesce(as_of_month < end_month, true) AS valid
        FROM months JOIN versions USING (accident_year)
    )
    GROUP BY accident_year, as_of_month
)
SELECT *, n_accidents - lag(n_accidents, 1, 0) OVER in_order AS accidents_change,
       n_killed - lag(n_killed, 1, 0) OVER in_order AS killed_change
FROM tolls WINDOW in_order AS (PARTITION BY accident_year ORDER BY as_of_month NULLS FIRST)
