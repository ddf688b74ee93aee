WITH reports AS (
    SELECT report_id, received_at AS reported_at, grav AS grav_reported FROM person_feed WHERE grav IN (1, 2, 3, 4)
    QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY received_at, grav) = 1
),
settled AS (
    SELECT grav_reported, coalesce(grav, grav_reported) AS grav_settled
    FROM reports r
    LEFT JOIN outcome_notices n
           ON n.report_id = r.report_id AND grav IN (1, 2, 3, 4) AND received_at <= reported_at + INTERVAL 30 DAYS
    QUALIFY row_number() OVER (PARTITION BY r.report_id ORDER BY received_at DESC, notice_id DESC) = 1
)
SELECT grav_reported, grav_settled, count(*) AS n_persons,
       count(*) / sum(count(*)) OVER (PARTITION BY grav_reported) * 100 AS pct_of_reported
FROM settled GROUP BY grav_reported, grav_settled
