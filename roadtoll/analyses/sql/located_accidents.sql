SELECT * REPLACE (lat::DOUBLE AS lat, lon::DOUBLE AS lon) FROM {accidents_with_toll}
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
