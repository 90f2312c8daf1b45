-- The first write that leaves its worker under 75 percent, counting the versions alive after it.
WITH writes AS (
    SELECT DISTINCT worker_id, change_id FROM visit_changes WHERE op <> 'D'
)
SELECT worker_id, change_id, count(*) AS total_visits, count(*) FILTER (done) AS done_visits
FROM writes JOIN ({{visit_history}}) USING (worker_id)
WHERE year(visit_date) = 2024
  AND (from_change_id IS NULL OR from_change_id <= change_id)
  AND (to_change_id IS NULL OR to_change_id > change_id)
GROUP BY worker_id, change_id
HAVING 100 * done_visits < 75 * total_visits
QUALIFY change_id = min(change_id) OVER (PARTITION BY worker_id)
