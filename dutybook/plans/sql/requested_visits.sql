-- The visits that each distinct request asks for, found one step at a time.
WITH RECURSIVE steps AS (
    SELECT DISTINCT *, 0 AS visit_no, requested_at::DATE AS visit_date
    FROM schedule_requests
    WHERE recurrence IN ('quinzenal', 'mensal')
    UNION ALL
    SELECT * FROM (
        SELECT * REPLACE (
            visit_no + 1 AS visit_no,
            (visit_date + if(recurrence = 'mensal', INTERVAL 1 MONTH, INTERVAL 14 DAYS))::DATE
                AS visit_date)
        FROM steps)
    WHERE plan_kind = 'count' AND visit_no <= visit_count
       OR plan_kind = 'until' AND visit_date <= until_date
)
SELECT plan_kind, request_id, visit_no, worker_id, home_id, visit_date, false AS done,
       0::DECIMAL(10, 2) AS paid
FROM steps
WHERE visit_no > 0
