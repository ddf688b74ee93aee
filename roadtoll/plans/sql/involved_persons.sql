SELECT * FROM {silver_accidents} a JOIN {silver_persons} p USING (num_acc)
