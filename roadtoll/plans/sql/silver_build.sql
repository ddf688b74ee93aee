WITH faults AS {raw_row_faults}, kept AS {kept_row_keys},
counted AS (
    SELECT table_name,
           (SELECT count(*) FROM faults v WHERE v.table_name = t.table_name) AS n_raw,
           (SELECT count(*) FROM kept k WHERE k.table_name = t.table_name) AS n_kept,
           (SELECT count(*) FROM faults v WHERE v.table_name = t.table_name AND fault = 'null_key') AS n_null_key,
           (SELECT count(*) FROM faults v WHERE v.table_name = t.table_name AND fault <> 'null_key') AS n_bad_value
    FROM (VALUES ('accidents'), ('roads'), ('vehicles'), ('persons')) t(table_name)
)
SELECT *, n_raw - n_kept - n_null_key - n_bad_value AS n_duplicate, n_raw - n_kept AS n_dropped,
       round(((n_raw - n_kept) / nullif(n_raw, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct_dropped
FROM counted
