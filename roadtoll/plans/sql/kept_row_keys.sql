SELECT 'accidents' AS table_name, num_acc FROM {silver_accidents}
UNION ALL SELECT 'roads', num_acc FROM {silver_roads}
UNION ALL SELECT 'vehicles', num_acc FROM {silver_vehicles}
UNION ALL SELECT 'persons', num_acc FROM {silver_persons}
