WITH persons AS {delivered_persons}
SELECT * FROM {silver_persons}
