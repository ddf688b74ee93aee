WITH RECURSIVE spots AS MATERIALIZED (
    SELECT num_acc, dep, lat, lon, row_number() OVER (PARTITION BY dep ORDER BY lon, lat, num_acc) - 1 AS position,
           count(*) OVER (PARTITION BY dep) AS n
    FROM {located_accidents} WHERE dep IS NOT NULL AND num_acc NOT IN (SELECT num_acc FROM {coordinate_outliers})
),
centres(iteration, dep, zone_no, n_accidents, centre_lat, centre_lon) AS (
    SELECT 0, dep, zone_no, 0::BIGINT, lat, lon FROM (SELECT *, unnest([1, 2, 3]) AS zone_no FROM spots)
    WHERE position = (2 * zone_no - 1) * n // 6
    UNION ALL
    SELECT iteration + 1, dep, zone_no, count(*) FILTER (nearest), coalesce(avg(lat) FILTER (nearest), centre_lat),
           coalesce(avg(lon) FILTER (nearest), centre_lon)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY num_acc ORDER BY pow(lat - centre_lat, 2) + pow(lon - centre_lon, 2), zone_no
        ) = 1 AS nearest
        FROM centres JOIN spots USING (dep) WHERE iteration < 10
    )
    GROUP BY iteration, dep, zone_no, centre_lat, centre_lon
)
SELECT * EXCLUDE (iteration) FROM centres WHERE iteration = 10
