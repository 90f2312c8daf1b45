-- What a delete of the workers under 75 percent does to each worker.
SELECT worker_id, count(visit_id) AS visit_refs,
       CASE WHEN total_visits > 0 AND 100 * done_visits >= 75 * total_visits THEN 'kept'
            WHEN count(visit_id) > 0 THEN 'blocked'
            ELSE 'deleted' END AS outcome
FROM ({{attendance_rate}}) LEFT JOIN visits USING (worker_id)
GROUP BY worker_id, total_visits, done_visits
