WITH files AS (
    SELECT kind, count(*) FILTER (accepted) AS n_files, count(*) FILTER (NOT accepted) AS n_refused
    FROM (SELECT DISTINCT kind FROM {delivered_columns}) kinds LEFT JOIN {bronze_header_check} headers USING (kind)
    GROUP BY kind
)
SELECT kind, n_files, n_refused, count(*) FILTER (position = 1) AS n_rows,
       count(DISTINCT number) FILTER (position = 1 AND state = 'valid') AS n_keys,
       count(*) FILTER (state <> 'valid') AS n_null_cells
FROM files LEFT JOIN {delivered_cells} cells USING (kind)
GROUP BY kind, n_files, n_refused
