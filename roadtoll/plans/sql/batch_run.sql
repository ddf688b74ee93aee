-- The reports' own statements, with the delivered rows standing in for the raw tables.
WITH accidents AS {delivered_accidents}, roads AS {delivered_roads}, persons AS {delivered_persons}
SELECT * FROM {stacked_reports}
