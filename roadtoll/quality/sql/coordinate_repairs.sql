WITH outliers AS (
    SELECT o.*, lat, lon FROM {coordinate_outliers} o JOIN {located_accidents} a USING (num_acc)
    WHERE o.dep IN (SELECT dep FROM departments)
),
fitting AS (
    SELECT num_acc, slip, y AS lat_repaired, x AS lon_repaired
    FROM (
        SELECT *, unnest([1, 2, 3, 4]) AS turn, unnest(['swapped', 'lat_sign', 'lon_sign', 'both_signs']) AS slip,
               unnest([lon, -lat, lat, -lat]) AS y, unnest([lat, lon, -lon, -lon]) AS x
        FROM outliers
    )
    WHERE abs(y) <= 90
      AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(centre_lat - y) / 2), 2)
          + cos(radians(y)) * cos(radians(centre_lat)) * pow(sin(radians(centre_lon - x) / 2), 2)))) <= 150
    QUALIFY row_number() OVER (PARTITION BY num_acc ORDER BY turn) = 1
)
SELECT num_acc, dep, lat, lon, slip, lat_repaired, lon_repaired FROM outliers LEFT JOIN fitting USING (num_acc)
