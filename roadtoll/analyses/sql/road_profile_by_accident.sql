SELECT catr, count(*) AS n_accidents, count(*) FILTER (a.n_killed > 0) AS n_fatal, sum(a.n_killed)::BIGINT AS n_killed,
       avg(vma) FILTER (vma NOT IN (-1, 0)) AS mean_vma,
       count(*) FILTER (surf = 2) / nullif(count(*) FILTER (surf NOT IN (-1, 0)), 0) * 100 AS pct_wet
FROM {accidents_with_toll} a JOIN {silver_roads} r USING (num_acc)
GROUP BY catr
