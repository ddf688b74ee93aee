WITH dated AS (SELECT * FROM {accidents_with_toll} WHERE date_accident IS NOT NULL),
days AS (
    SELECT c.dep, calendar_date, count(num_acc) AS n_accidents, coalesce(sum(n_killed), 0)::BIGINT AS n_killed
    FROM (
        SELECT dep, unnest(generate_series(DATE '2018-01-01', DATE '2022-12-31', INTERVAL 1 DAY))::DATE AS calendar_date
        FROM (SELECT DISTINCT dep FROM dated)
    ) c
    LEFT JOIN dated d ON d.dep IS NOT DISTINCT FROM c.dep AND d.date_accident = c.calendar_date
    GROUP BY c.dep, calendar_date
)
SELECT *, sum(n_accidents) OVER (PARTITION BY dep ORDER BY calendar_date ROWS 6 PRECEDING) / 7 AS mean_accidents_7d,
       (sum(n_killed) OVER (PARTITION BY dep ORDER BY calendar_date ROWS 364 PRECEDING))::BIGINT AS killed_365d,
       (sum(n_killed) OVER (PARTITION BY dep, year(calendar_date) ORDER BY calendar_date))::BIGINT AS killed_year_to_date
FROM days
QUALIFY calendar_date >= DATE '2019-01-01'
