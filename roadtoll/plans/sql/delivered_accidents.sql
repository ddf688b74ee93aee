SELECT num_acc AS accident_id, * EXCLUDE (delivery_id, num_acc) FROM {bronze_accidents}
