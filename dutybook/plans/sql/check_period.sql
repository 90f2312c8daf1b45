-- Distinct requests with an invalid recurrence.
SELECT DISTINCT request_id, plan_kind, recurrence
FROM schedule_requests
WHERE recurrence IS NULL OR recurrence NOT IN ('quinzenal', 'mensal')
