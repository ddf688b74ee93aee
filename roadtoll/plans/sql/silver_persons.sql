SELECT DISTINCT * FROM persons WHERE num_acc IS NOT NULL AND grav IN (1, 2, 3, 4)
