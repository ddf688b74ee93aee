SELECT DISTINCT * FROM vehicles WHERE num_acc IS NOT NULL
