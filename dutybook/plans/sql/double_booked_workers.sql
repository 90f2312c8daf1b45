-- Workers' days with more than one visit.
SELECT worker_id, visit_date, count(*) AS visit_count, count(DISTINCT home_id) AS home_count,
       min(visit_id) AS first_visit_id
FROM visits
WHERE worker_id IS NOT NULL AND visit_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
