WITH placed AS (
    SELECT dep, catr, trim(voie, ' ') AS voie, TRY_CAST(pr AS BIGINT) * 1000 + TRY_CAST(pr1 AS BIGINT) AS metre, n_killed
    FROM {accidents_with_toll} a JOIN {silver_roads} r USING (num_acc)
    WHERE dep IS NOT NULL AND catr IN (1, 2, 3) AND trim(r.voie, ' ') <> ''
      AND regexp_full_match(pr, '[0-9]{1,6}') AND regexp_full_match(pr1, '[0-9]{1,6}')
),
stretches AS (
    SELECT dep, catr, voie, metre AS start_metre, count(*) OVER stretch AS n_accidents,
           (sum(n_killed) OVER stretch)::BIGINT AS n_killed,
           count(*) OVER (PARTITION BY dep, catr, voie) AS n_road_accidents
    FROM placed
    WINDOW stretch AS (PARTITION BY dep, catr, voie ORDER BY metre RANGE BETWEEN CURRENT ROW AND 999 FOLLOWING)
)
SELECT * FROM stretches QUALIFY row_number() OVER (PARTITION BY dep, catr, voie ORDER BY n_accidents DESC, start_metre) = 1
