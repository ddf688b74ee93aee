WITH communes AS (
    SELECT dep, com, count(*) AS n_accidents, count(*) FILTER (n_killed > 0) AS n_fatal, n_fatal / n_accidents AS share
    FROM {accidents_with_toll} WHERE dep IS NOT NULL AND com <> '' GROUP BY dep, com
),
centred AS (
    SELECT *, sum(n_fatal) OVER d / sum(n_accidents) OVER d AS usual, usual * (1 - usual) AS noise
    FROM communes WINDOW d AS (PARTITION BY dep)
),
weighted AS (
    SELECT *, greatest(sum(n_accidents * pow(share - usual, 2) - noise) OVER d / sum(n_accidents) OVER d, 0) AS signal,
           coalesce(signal / nullif(signal + noise / n_accidents, 0), 0) AS own_weight
    FROM centred WINDOW d AS (PARTITION BY dep)
)
SELECT dep, com, n_accidents, n_fatal, share * 100 AS pct_fatal,
       (usual + own_weight * (share - usual)) * 100 AS pct_fatal_smoothed, own_weight
FROM weighted
