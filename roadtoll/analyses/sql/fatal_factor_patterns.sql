WITH items AS (
    SELECT n_killed > 0 AS fatal, 'agg=' || nullif(agg, -1) AS agg, 'atm=' || nullif(atm, -1) AS atm,
           'catr=' || nullif(catr, -1) AS catr, 'col=' || nullif(col, -1) AS col, 'inter=' || nullif(inter, -1) AS inter,
           'lum=' || nullif(lum, -1) AS lum, 'surf=' || nullif(surf, -1) AS surf
    FROM {accidents_with_toll} a LEFT JOIN {silver_roads} r USING (num_acc)
),
item_sets AS (
    SELECT concat_ws(',', agg, atm, catr, col, inter, lum, surf) AS item_set,
           list_count([agg, atm, catr, col, inter, lum, surf])::INT AS n_items,
           7 - bit_count(grouping(agg, atm, catr, col, inter, lum, surf)) AS n_grouped,
           count(*) FILTER (fatal) AS n_fatal, count(*) AS n_accidents
    FROM items GROUP BY CUBE (agg, atm, catr, col, inter, lum, surf)
)
SELECT item_set, n_items, n_fatal, n_accidents, n_fatal / n_accidents / (SELECT avg(fatal::INT) FROM items) AS lift
FROM item_sets
WHERE n_items = n_grouped AND n_items > 0 AND n_fatal > 0 AND n_fatal * 50 >= (SELECT count(*) FROM items WHERE fatal)
