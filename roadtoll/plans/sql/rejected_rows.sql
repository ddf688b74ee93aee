WITH faults AS {raw_row_faults},
surplus AS (SELECT table_name, num_acc FROM faults WHERE fault IS NULL EXCEPT ALL SELECT * FROM {kept_row_keys})
SELECT table_name, fault AS reason, num_acc, count(*) AS n_rows FROM faults WHERE fault IS NOT NULL GROUP BY ALL
UNION ALL
SELECT table_name, 'duplicate', num_acc, count(*) FROM surplus GROUP BY table_name, num_acc
