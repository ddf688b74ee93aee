WITH located AS {located_accidents}
SELECT num_acc, dep, centre_lat, centre_lon,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(centre_lat - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(centre_lat)) * pow(sin(radians(centre_lon - lon) / 2), 2)))) AS distance_km
FROM located
JOIN (SELECT dep, median(lat) AS centre_lat, median(lon) AS centre_lon FROM located GROUP BY dep) centres USING (dep)
WHERE distance_km > 150
