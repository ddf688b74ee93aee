WITH cells AS (
    SELECT floor(lat * 100)::INT AS cell_y, floor(lon * 100)::INT AS cell_x, count(*) AS n_accidents,
           sum(n_killed)::BIGINT AS n_killed
    FROM {located_accidents} GROUP BY cell_y, cell_x
)
SELECT c.cell_y, c.cell_x, c.n_accidents, c.n_killed, (c.n_accidents + coalesce(sum(n.n_accidents), 0))::BIGINT AS n_around,
       c.n_accidents > coalesce(max(n.n_accidents), 0) AS is_peak
FROM (SELECT *, unnest([-1, -1, -1, 0, 0, 1, 1, 1]) AS dy, unnest([-1, 0, 1, -1, 1, -1, 0, 1]) AS dx FROM cells) c
LEFT JOIN cells n ON n.cell_y = c.cell_y + dy AND n.cell_x = c.cell_x + dx
GROUP BY c.cell_y, c.cell_x, c.n_accidents, c.n_killed
