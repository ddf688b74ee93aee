-- All ordered pairs of accidents up to a little over 100 m apart, among those with nearly the same latitude.
WITH banded AS (SELECT num_acc, lat, lon, floor(lat * 1000)::INT AS band FROM {located_accidents})
SELECT a.num_acc AS one, b.num_acc AS other,
       2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS metres
FROM (SELECT num_acc, lat, lon, band + unnest([-1, 0, 1]) AS band FROM banded) a JOIN banded b USING (band)
WHERE one <> other AND metres < 110
