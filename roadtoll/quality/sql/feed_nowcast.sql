WITH days AS (
    SELECT date_accident, count(*) FILTER (days_late <= 0) AS n_same_day, count(*) FILTER (days_late <= 30) AS n_settled
    FROM (
        SELECT date_accident, min(received_at)::DATE - date_accident AS days_late
        FROM person_feed WHERE date_accident IS NOT NULL GROUP BY date_accident, report_id
    )
    GROUP BY date_accident
)
SELECT d.date_accident, d.n_same_day, d.n_settled,
       d.n_same_day * (sum(past.n_settled) / nullif(sum(past.n_same_day), 0)) AS n_expected
FROM days d LEFT JOIN days past ON d.date_accident - past.date_accident BETWEEN 30 AND 57
GROUP BY d.date_accident, d.n_same_day, d.n_settled
