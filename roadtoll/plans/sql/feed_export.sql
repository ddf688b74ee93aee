SELECT num_acc, dep, atm, date_accident, heure, grav FROM {involved_persons}
