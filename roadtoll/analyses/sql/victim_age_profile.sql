SELECT catu, sexe, grav, count(*) AS n_persons, count(age) AS n_aged, quantile_cont(age, 0.25) AS age_q1,
       quantile_cont(age, 0.5) AS age_median, quantile_cont(age, 0.75) AS age_q3
FROM (
    SELECT *, CASE WHEN year(date_accident) - an_nais BETWEEN 0 AND 110 THEN year(date_accident) - an_nais END AS age
    FROM {involved_persons}
)
GROUP BY catu, sexe, grav
