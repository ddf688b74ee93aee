SELECT num_acc, dep, com, date_accident, heure, n_persons, n_killed FROM {accidents_with_toll} WHERE dep = '01'
