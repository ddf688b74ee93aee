SELECT DISTINCT notice_id, report_id, num_acc, f.grav AS grav_reported, n.grav AS grav_noticed, n.received_at AS noticed_at
FROM person_feed f JOIN outcome_notices n USING (report_id)
WHERE n.received_at BETWEEN f.received_at - INTERVAL 1 HOUR AND f.received_at + INTERVAL 30 DAYS
  AND f.grav IN (1, 2, 3, 4) AND n.grav IN (1, 2, 3, 4) AND f.grav <> n.grav
