WITH riders AS (
    SELECT CASE WHEN catv IN (7, 10) AND secu1 IN (0, 1) THEN 'belt in a car or van'
                WHEN catv IN (2, 31, 33) AND secu1 IN (0, 2) THEN 'helmet on a motorcycle or moped'
                WHEN catv IN (1, 50) AND secu1 IN (0, 2) THEN 'helmet on a bicycle or scooter' END AS equipment,
           secu1 <> 0 AS worn, grav = 2 AS killed, catr, agg, col
    FROM {person_wide_table} WHERE catu IN (1, 2)
),
strata AS (
    SELECT equipment, count(*) FILTER (worn) AS n1, count(*) FILTER (worn AND killed) AS a,
           count(*) FILTER (NOT worn) AS n0, count(*) FILTER (NOT worn AND killed) AS b, count(*) AS n
    FROM riders WHERE equipment IS NOT NULL GROUP BY equipment, catr, agg, col
),
pooled AS (
    SELECT equipment, sum(n1)::BIGINT AS n_with, sum(a)::BIGINT AS killed_with, sum(n0)::BIGINT AS n_without,
           sum(b)::BIGINT AS killed_without, sum(a * n0 / n) / nullif(sum(b * n1 / n), 0) AS risk_ratio,
           sqrt(sum((n1::DOUBLE * n0 * (a + b) - a::DOUBLE * b * n) / n / n)
                / nullif(sum(a * n0 / n) * sum(b * n1 / n), 0)) AS spread
    FROM strata GROUP BY equipment
)
SELECT * EXCLUDE (spread), risk_ratio / exp(1.96 * spread) AS ratio_low, risk_ratio * exp(1.96 * spread) AS ratio_high
FROM pooled
