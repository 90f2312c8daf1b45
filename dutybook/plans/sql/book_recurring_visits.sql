-- The visits of all valid requests, under the next free ids.
SELECT (SELECT coalesce(max(visit_id), 0) FROM visits)
           + row_number() OVER (ORDER BY request_id, visit_date) AS visit_id,
       request_id, worker_id, home_id, visit_date, done, paid
FROM ({{requested_visits}})
WHERE worker_id IN (SELECT member_id FROM roster WHERE member_kind = 'worker')
  AND home_id IN (SELECT home_id FROM homes)
