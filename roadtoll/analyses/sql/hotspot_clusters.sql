WITH RECURSIVE neighbours AS MATERIALIZED (SELECT one, other FROM {nearby_pairs} WHERE metres <= 50),
cores AS (SELECT one AS core FROM neighbours GROUP BY one HAVING count(*) >= 3),
reached(core, origin) AS (
    SELECT core, core FROM cores
    UNION
    SELECT other, origin FROM reached JOIN neighbours ON one = core
    WHERE other > origin AND other IN (SELECT core FROM cores)
),
clusters AS (SELECT core, min(origin) AS cluster_id FROM reached GROUP BY core),
members AS (
    SELECT num_acc, min(cluster_id) AS cluster_id
    FROM (SELECT core AS num_acc, cluster_id FROM clusters
          UNION ALL SELECT other, cluster_id FROM clusters JOIN neighbours ON one = core)
    GROUP BY num_acc
)
SELECT num_acc, num_acc IN (SELECT core FROM cores) AS is_core, cluster_id, cluster_size
FROM {located_accidents} located
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM members) sized USING (num_acc)
