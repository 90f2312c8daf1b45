-- The first visit that took each worker under 75 percent.
SELECT *
FROM ({{running_attendance}})
WHERE 100 * done_visits < 75 * total_visits
QUALIFY visit_id = min(visit_id) OVER (PARTITION BY worker_id)
