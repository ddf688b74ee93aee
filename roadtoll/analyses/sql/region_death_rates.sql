WITH listed AS (
    SELECT dep, region_code, CASE WHEN population > 0 THEN population END AS people, coalesce(killed, 0) AS killed
    FROM departments
    LEFT JOIN (SELECT dep, count(*) AS killed FROM {involved_persons} WHERE grav = 2 GROUP BY dep) deaths USING (dep)
)
SELECT CASE WHEN dep IS NOT NULL THEN 'department' WHEN region_code IS NOT NULL THEN 'region' ELSE 'country' END AS area_kind,
       coalesce(dep, region_code, 'all') AS area_code, coalesce(sum(killed), 0)::BIGINT AS n_killed,
       sum(people)::BIGINT AS population,
       sum(killed) FILTER (people IS NOT NULL) / sum(people) * 1000000 AS killed_per_million
FROM listed
GROUP BY ROLLUP (region_code, dep)
