WITH days AS (
    SELECT date_accident, sum(n)::BIGINT AS n_accidents,
           first(atm ORDER BY n DESC, atm) FILTER (atm IS NOT NULL) AS main_atm
    FROM (SELECT date_accident, atm, count(*) AS n FROM {silver_accidents} WHERE date_accident IS NOT NULL GROUP BY ALL)
    GROUP BY date_accident
),
usual AS (
    SELECT d.date_accident, median(coalesce(earlier.n_accidents, 0)) AS usual_count
    FROM (SELECT date_accident, unnest(range(7, 57, 7))::INT AS back FROM days) d
    LEFT JOIN days earlier ON earlier.date_accident = d.date_accident - back
    WHERE d.date_accident - 56 >= (SELECT min(date_accident) FROM days)
    GROUP BY d.date_accident
)
SELECT date_accident, n_accidents, usual_count,
       coalesce(n_accidents >= 3 AND n_accidents > 2 * usual_count, false) AS abnormal, main_atm
FROM days LEFT JOIN usual USING (date_accident)
