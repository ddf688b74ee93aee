SELECT dep, catr, count(*) AS "count" FROM {silver_accidents} a JOIN {silver_roads} r USING (num_acc) GROUP BY dep, catr
