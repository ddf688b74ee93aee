SELECT dep, date_accident, count(DISTINCT report_id) AS n_persons, daily_mean
FROM person_feed
JOIN (
    SELECT dep, count(*) / 1461 AS daily_mean FROM {involved_persons}
    WHERE date_accident BETWEEN DATE '2019-01-01' AND DATE '2022-12-31' GROUP BY dep
) baseline USING (dep)
WHERE date_accident IS NOT NULL
GROUP BY dep, date_accident, daily_mean
HAVING n_persons >= 5 AND n_persons > 2 * daily_mean
