SELECT * REPLACE (nullif(dep, '') AS dep) FROM person_feed
